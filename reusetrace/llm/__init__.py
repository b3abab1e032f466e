"""Operators that turn raw text into training data for language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow
these conventions, with operator-specific behaviour documented in their own docstrings:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never
  truncated.
- The output has one row per input row. Duplicate rows produce duplicate results, rows that share
  an id are evaluated on their own text, and null ids are preserved like any other id.
- Extra columns are never read, so their names cannot collide. The ``drop_*`` and ``redact_*``
  functions pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from reusetrace.llm.alignment import align_tokens, link_statistics
from reusetrace.llm.columns import replace_spans
from reusetrace.llm.contamination import drop_contaminated, find_contamination
from reusetrace.llm.conversations import (
    repair_conversations,
    repair_reports,
    repaired_turns,
)
from reusetrace.llm.kneser_ney import train_ngram_model
from reusetrace.llm.language import identify_languages, learn_languages
from reusetrace.llm.licenses import known_licenses, scan_licenses, wording_digests
from reusetrace.llm.line_dedup import (
    drop_repeated_lines,
    find_repeated_lines,
    line_hashes,
)
from reusetrace.llm.line_runs import LineRuns
from reusetrace.llm.main_text import extract_main_text
from reusetrace.llm.packing import cut_pieces, pack_pieces, pack_sequences
from reusetrace.llm.perplexity import (
    held_out_perplexity,
    score_perplexity,
    threshold_by_language,
)
from reusetrace.llm.personal_data import find_personal_data
from reusetrace.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)
from reusetrace.llm.secret_scan import redact_secrets, scan_secrets, train_secret_model
from reusetrace.llm.simhash import drop_near_duplicates, near_duplicate_groups

__all__ = [
    "LineRuns",
    "align_tokens",
    "apply_quality_rules",
    "cut_pieces",
    "drop_contaminated",
    "drop_low_quality",
    "drop_near_duplicates",
    "drop_repeated_lines",
    "extract_main_text",
    "find_contamination",
    "find_personal_data",
    "find_repeated_lines",
    "held_out_perplexity",
    "identify_languages",
    "known_licenses",
    "learn_languages",
    "learn_quality_rules",
    "line_hashes",
    "link_statistics",
    "near_duplicate_groups",
    "pack_pieces",
    "pack_sequences",
    "redact_secrets",
    "repair_conversations",
    "repair_reports",
    "repaired_turns",
    "replace_spans",
    "scan_licenses",
    "scan_secrets",
    "score_perplexity",
    "threshold_by_language",
    "train_ngram_model",
    "train_secret_model",
    "wording_digests",
]
