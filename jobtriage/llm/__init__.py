"""Preparing a text corpus for training language models: filter, deduplicate, scrub and encode.

The rest of the library does not depend on this subpackage.
"""
