"""Operators of a training-data pipeline for language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the stored ``documents`` and ``embeddings`` tables.
"""
