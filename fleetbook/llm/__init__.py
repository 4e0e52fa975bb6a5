"""Preparation of text and vector collections for training language models.

Tokenising, packing and chat formatting; quality, language, licence and
personal-data labels; near-duplicate groups and nearest neighbours. Each
operator takes and returns DataFrames; ``queries`` applies them to whole tables.
"""
