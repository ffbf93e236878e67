"""Named jobs over a folder of Parquet tables.

Each job function takes ``(spark, base)`` where ``base`` is the folder that
holds the input tables, and returns the finished result as a DataFrame.
Functions named ``run_*`` take explicit input and output locations and write
their result as text, refusing to overwrite an existing location.
"""
