"""Jobs: compositions of operators that read tables and produce results.

Functions that take DataFrames hold the logic; functions named ``*_job`` take
``(spark, data_dir)``, read the Parquet tables of that folder, run the logic
and write whatever the job persists.
"""
