"""Readers for the landed feed, the request plan and the raw provider responses."""

from matchlake.sources.responses import (
    classify_responses,
    decode_records,
    record_structure,
    typed_records,
)
from matchlake.sources.tables import read_table

__all__ = ["classify_responses", "decode_records", "read_table", "record_structure", "typed_records"]
