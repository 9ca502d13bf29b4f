"""Complete jobs: read a data folder, run the operators, write the outputs.

Every ``*_job`` function takes a SparkSession and the folder holding the
input tables (``<name>.parquet``) and returns the job's result as a
DataFrame. Jobs that write files put them in a fresh run folder under the
cluster's shared checkpoint folder unless an output folder is given, and
return the written table read back, so the result is not computed twice.
"""
