"""quire: Spark jobs for an archive of plain-text books.

Modules:

* ``quire.sources``: the landing log of book deliveries, the corpus it yields, and
  plain-text files in folders (whole-file and line scans, word-count output).
* ``quire.functions``: column expressions for header fields, cleaning and tokenising.
* ``quire.operators``: DataFrame-to-DataFrame operators: catalogue reports, word counts,
  TF-IDF weights, cosine similarity, the author influence graph and graph algorithms,
  approximate sketches and learned models.
* ``quire.plans``: queries and whole jobs over a folder of Parquet tables.
* ``quire.streaming``: the same results kept current while files and lines arrive.
"""

__version__ = "0.1.0"
