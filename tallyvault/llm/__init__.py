"""Text corpus preparation for language model training.

The operators are DataFrame transformations; ``jobs`` applies them to the tables in a folder. Nothing else in the
library depends on this subpackage.
"""
