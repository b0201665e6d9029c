"""Text and vector jobs for preparing training corpora.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); `jobs` applies them to stored tables.
"""
