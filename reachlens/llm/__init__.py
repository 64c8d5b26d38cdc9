"""Operators that prepare text for language-model training: filtering, duplicate
removal, decontamination, licence scans, archives, token ids and token counts.

Each module holds one operator with its own parameters; ``jobs`` applies them
to the stored tables. Nothing outside this package imports it.
"""
