"""Text corpus preparation for language-model training: filtering, deduplication, mixing, scoring and tokenisation.

This subpackage uses the library's general helpers; nothing else in the library depends on it.
"""
