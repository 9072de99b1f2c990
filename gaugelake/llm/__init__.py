"""Operators that turn a web crawl into training data for language models.

All operators follow the same conventions. Ids are integers. Unrecognized columns are passed through
unchanged, and an output column overwrites any input column with the same name. Empty input produces
an empty result with the usual schema.
"""
