"""feedspark: a Spark-native registry for plain-text microblog feeds.

Feeds are collected, parsed, validated and deduplicated into two tables
(``users`` and ``tweets``) plus a positional text index, then listed,
searched, paged and exported -- all as DataFrame jobs.
"""

__version__ = "0.1.0"
