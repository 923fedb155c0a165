"""Named queries over a folder of input tables, and incremental jobs over a store.

Query functions take ``(spark, data_dir, ...)``, read the inputs they need and
return a DataFrame.  Jobs take a store location and keep derived tables
current from a time cursor.
"""
