"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and mixing.

Nothing else in the library depends on this package. See ``README.md`` in this folder.
"""
