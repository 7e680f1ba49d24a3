"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenisation.

The operators take DataFrames of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``).
Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""

from gridmetrics.llm.byte_bpe import decode_ids, encode_documents, load_ranks
from gridmetrics.llm.decontamination import drop_contaminated, find_contamination
from gridmetrics.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gridmetrics.llm.html_extraction import extract_main_text, train_block_classifier
from gridmetrics.llm.language_id import (
    declared_language,
    identify_languages,
    keep_languages,
    train_language_model,
)
from gridmetrics.llm.sentence_dedup import remove_repeated_sentences
from gridmetrics.llm.simhash import drop_near_duplicates, near_duplicates
from gridmetrics.llm.suffix_dedup import remove_repeated_bytes
from gridmetrics.llm.token_counts import count_tokens
from gridmetrics.llm.url_filter import judge_urls

__all__ = [
    "count_tokens",
    "declared_language",
    "decode_ids",
    "drop_contaminated",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "encode_documents",
    "exact_duplicates",
    "extract_main_text",
    "find_contamination",
    "identify_languages",
    "judge_urls",
    "keep_languages",
    "load_ranks",
    "near_duplicates",
    "remove_repeated_bytes",
    "remove_repeated_sentences",
    "train_block_classifier",
    "train_language_model",
]
