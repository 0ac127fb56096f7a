"""Prepare text corpora for language model training. No other part of the library depends on this.

See ``README.md`` in this directory for the operators and how they scale.

Every operator processes texts without truncation and returns empty output for empty input. It reads
only its documented columns, so other columns may have any name. Each operator's docstring describes
how it handles nulls, empty texts, ties and duplicate rows.
"""
