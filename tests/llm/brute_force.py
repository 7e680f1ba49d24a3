"""Brute-force reference implementations of the corpus operators, for lists of ``(doc_id, text)``."""

import re
import string
from itertools import combinations

import sentencepiece
import tiktoken
import xxhash

from gridmetrics.llm.kernels.merges import SPLIT_PATTERN


def _utf8(text):
    return (text or "").encode()


def _remove_bytes(data, removal_mask):
    """Return the remaining bytes and the maximal runs of removed bytes."""
    runs = [match.span() for match in re.finditer(b"\1+", removal_mask)]
    return (
        bytes(byte for byte, is_removed in zip(data, removal_mask) if not is_removed),
        runs,
    )


def without_repeated_bytes(docs, window_size):
    """Remove byte windows also found under a lower ``doc_id``; return ``(doc_id, remaining_bytes, runs)`` per row."""
    min_doc_ids = {}
    for doc_id, text in docs:
        data = _utf8(text)
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            window = data[start : start + window_size]
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in docs:
        data = _utf8(text)
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if min_doc_ids[data[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"\1" * window_size
        results.append((doc_id, *_remove_bytes(data, removal_mask)))
    return results


def _sentence_spans(data, sentences, min_bytes, long_bytes):
    words = list(re.finditer(rb"(\S+)(\s*)", data))
    ends_sentence = [
        re.search(rb"""[.!?]["')\]]?$""", word[1]) or b"\n" in word[2] for word in words
    ]
    first_words = [
        word
        for word, starts_sentence in zip(words, [True, *ends_sentence])
        if starts_sentence
    ]
    boundaries = [word.start() for word in first_words] + [len(data)]
    for index, start in enumerate(boundaries):
        for count, stop in enumerate(boundaries[index + 1 :], 1):
            normalized = b" ".join(data[start:stop].lower().split()) + b" "
            is_complete = count >= sentences and len(normalized) >= min_bytes
            if is_complete or count < sentences and len(normalized) >= long_bytes:
                yield normalized, start, stop
            if is_complete:
                break


def without_repeated_sentences(docs, sentences=3, min_bytes=50, long_bytes=200):
    """Remove duplicate sentence spans and return ``(doc_id, text, runs)`` per row."""
    min_doc_ids, deduplicated = {}, {}
    for doc_id, data in sorted(
        {(doc_id, _utf8(text)) for doc_id, text in docs if doc_id is not None}
    ):
        removal_mask, seen = bytearray(len(data)), set()
        for span, start, stop in _sentence_spans(
            data, sentences, min_bytes, long_bytes
        ):
            if min_doc_ids.setdefault(span, doc_id) < doc_id or span in seen:
                removal_mask[start:stop] = b"\1" * (stop - start)
            seen.add(span)
        deduplicated[doc_id, data] = _remove_bytes(data, removal_mask)
    results = [
        (doc_id, *deduplicated.get((doc_id, _utf8(text)), (_utf8(text), [])))
        for doc_id, text in docs
    ]
    return [
        (doc_id, remaining_bytes.decode(), runs)
        for doc_id, remaining_bytes, runs in results
    ]


def _shingles(words, width):
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def simhash(text, width=4):
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), 42)
        for shingle in _shingles(_utf8(text).lower().split(), width)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def hamming_components(fingerprints, max_distance):
    return connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def simhash_groups(docs, width=4, max_distance=4):
    """Cluster near-duplicates by SimHash and return ``(doc_id, fingerprint, component_id)`` per row."""
    doc_fingerprints = [(doc_id, simhash(text, width)) for doc_id, text in docs]
    components = hamming_components(
        [fingerprint for _, fingerprint in doc_fingerprints], max_distance
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    ):
        min_doc_ids[components[fingerprint]] = doc_id
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def contained_items(docs, items, width=5, threshold=0.8):
    """Match benchmark items by shingle containment and return ``(doc_id, [(item_id, containment)])`` per row."""
    separators = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
    to_spaces = str.maketrans(separators, " " * len(separators))

    def extract_shingles(text):
        return set(
            _shingles(
                [
                    word
                    for word in (text or "").lower().translate(to_spaces).split(" ")
                    if word
                ],
                width,
            )
        )

    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := extract_shingles(text))
    ]
    results = []
    for doc_id, text in docs:
        doc_shingles = extract_shingles(text)
        containments = {
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in shingled_items
        }
        results.append(
            (
                doc_id,
                sort_rows(match for match in containments if match[1] >= threshold),
            )
        )
    return results


def url_verdict(url, rules, default="allow"):
    """Apply the longest matching rule to the URL and return ``(host, path, rule, verdict)``."""
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, 0, None, default))[2:])


def sentencepiece_token_counts(docs, model_path):
    """Tokenize with SentencePiece and return ``(doc_id, n_bytes, n_tokens)`` per row."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [
        (doc_id, len(_utf8(text)), len(model.encode(text or "")))
        for doc_id, text in docs
    ]


def byte_bpe_ids(docs, ranks):
    """Tokenize with tiktoken and return ``(doc_id, ids)`` per row."""
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [(doc_id, encoding.encode_ordinary(text or "")) for doc_id, text in docs]


def sort_rows(rows):
    """Sort rows in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
