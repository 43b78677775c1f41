"""patternlab: pattern-finding analytics over large tables, written as Spark jobs.

Four families of jobs, all DataFrame in, DataFrame out:

* record analytics over categorised records (counts, distinct values, top-k,
  overlap between yearly exports),
* rating prediction (reproducible splits, mean baselines, alternating least
  squares with and without user and item biases),
* market-basket mining (frequent itemsets, association rules and their
  interest),
* k-means clustering of set-valued entities (profiles, sparse 0/1 vectors,
  distances, seeded Lloyd iterations).

``sources`` parse raw inputs, ``functions`` holds column-level helpers,
``operators`` the DataFrame operators, ``streaming`` the incremental jobs and
``plans`` the named jobs that read a folder of tables and compose operators.
"""

__version__ = "0.1.0"
