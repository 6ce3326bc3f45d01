"""Text corpus preparation for language model training: filtering, deduplication, mixing, sharding and tokenization.

The subpackage is optional. It builds on the library's general helpers, and nothing else in the library imports it.
"""
