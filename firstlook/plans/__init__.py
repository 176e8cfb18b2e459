"""End-to-end batch jobs that read an input and write results to an output directory."""
