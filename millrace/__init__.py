"""millrace: batch analytics jobs expressed as Spark DataFrame plans.

The package is organised by layer:

* ``functions`` - reusable column expressions (tokenisers, cosine distance,
  strict integer-pair parsing, seeded hashing).
* ``sources`` - readers and writers for delimited text, adjacency lines,
  feature rows and saved count models.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: joins and set
  operations, word statistics, sparse matrices, PageRank, k-means, k-NN and
  categorical Naive Bayes.
* ``plans`` - named jobs that read a folder of Parquet tables and compose the
  operators into a finished result.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
