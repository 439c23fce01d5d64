"""threadlens: analytics of link-sharing forum stories and comments on Spark.

Cleans, samples, joins and exports stories and comments, and reports how
story score varies with title and body words, three-word phrases, link
domains, authors, commenters and posting time.  Every job is a plan of
DataFrame operations over Spark's own expressions.
"""

__version__ = "0.1.0"
