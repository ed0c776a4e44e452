"""Text corpus preparation for language-model training: filter, deduplicate, search, mix, shard and encode.

Operators read only the specified columns, so other columns may have any name. IDs are integers.
The rest of the library does not depend on this package.
"""
