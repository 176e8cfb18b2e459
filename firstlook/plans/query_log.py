"""Evaluate how well a corpus covers the queries in a search log of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlook.functions.columns import quoted_col, require_columns
from firstlook.partitioning import spread
from firstlook.plans.email_analysis import save_model
from firstlook.plans.publishing import publish
from firstlook.scratch import materialize, temp_workspace
from firstlook.session import run_concurrently
from firstlook.sources.tables import read_table
