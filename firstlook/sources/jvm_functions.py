"""Expose small Java helpers as Spark functions, for work that must run in the executor JVMs.

They are compiled on first use with Spark's bundled Janino compiler and distributed to executors
as a JAR in scratch storage, so the library needs no build step.
"""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from firstlook import filesystem
from firstlook.functions.columns import sql_string_literal
from firstlook.scratch import get_session_dir

_REGISTRATION = threading.Lock()


@lru_cache(maxsize=8)
def _compile(spark: SparkSession, source_file: str):
    """Compile a Java source file, ship its classes to the executors and return its class loader."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath(source_file).read_text())
    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    jar_path = f"{get_session_dir(spark)}/functions-{uuid.uuid4().hex}.jar"
    filesystem.write_bytes(spark, jar_path, jar_buffer.getvalue())
    spark.sql(f"ADD JAR {sql_string_literal(jar_path)}")
    return compiler.getClassLoader()


def _instantiate(spark: SparkSession, class_name: str):
    loader = _compile(spark, f"{class_name.partition('$')[0]}.java")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return spark._jvm.org.apache.hadoop.util.ReflectionUtils.newInstance(
        loader.loadClass(f"firstlook.{class_name}"), hadoop_conf
    )


def _java_type(spark: SparkSession, ddl: str):
    return spark._jsparkSession.parseDataType(DataType.fromDDL(ddl).json())


def call_java(
    spark: SparkSession, class_name: str, return_type: str, *args: Column
) -> Column:
    """Call a nested Java class from this package as a UDF. ``class_name`` is ``File$Class``.

    Classes that implement Hadoop's ``Configurable`` receive the session's Hadoop configuration.
    """
    udf_name = f"firstlook_{class_name.replace('$', '_').lower()}"
    with _REGISTRATION:
        if not spark.catalog.functionExists(udf_name):
            instance = _instantiate(spark, class_name)
            java_type = _java_type(spark, return_type)
            spark._jsparkSession.udf().register(udf_name, instance, java_type)
    return F.call_udf(udf_name, *args)


def flat_map_java(df: DataFrame, class_name: str, schema: str) -> DataFrame:
    """Flat-map ``df`` to rows of ``schema`` using a Java class, loaded as in ``call_java``."""
    spark = df.sparkSession
    with _REGISTRATION:
        instance = _instantiate(spark, class_name)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.row(_java_type(spark, schema))
    return DataFrame(df._jdf.flatMap(instance, encoder), spark)
