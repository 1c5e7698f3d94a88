"""Pure-Python reference implementations of the corpus operators, over `{doc_id: text}` mappings."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

Texts = dict[int, str | None]

WHITESPACE = " \t\n\x0b\f\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(tokens: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def _find_covered_positions(tokens: list[str], width: int, predicate) -> set[int]:
    starts = [
        start
        for start, window in enumerate(windows(tokens, width))
        if predicate(window)
    ]
    return {start + offset for start in starts for offset in range(width)}


def find_benchmark_hits(
    texts: Texts, items: list[tuple[int, str | None]]
) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if item_tokens := tokenize(text):
            for window in windows(item_tokens, min(10, len(item_tokens))):
                ngram_index[window].add(str(item_id))
    widths = set(map(len, ngram_index))
    rows = []
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        hits = {
            pos
            for width in widths
            for pos in _find_covered_positions(tokens, width, ngram_index.__contains__)
        }
        ids = {
            item
            for width in widths
            for window in windows(tokens, width)
            for item in ngram_index.get(window, ())
        }
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                len(ids),
                sha256(",".join(sorted(ids))),
                bool(hits),
            )
        )
    return rows


def match_url_rule(url: str | None, rules) -> tuple[str, str, str | None, str | None]:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def compute_mix_targets(
    sizes: dict[str | None, int], cycle=(5, 2, 1), max_epochs: int = 3
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: cycle[i % len(cycle)] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = float(max_epochs * sizes[source])
            del weights[source]


def compute_base_quality(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 8))
    n_repeated = len(
        _find_covered_positions(tokens, 8, lambda window: counts[window] > 1)
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    is_low_quality = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_low_quality,
    )


def find_repeated_substrings(texts: Texts, k: int = 35) -> list[tuple]:
    counts = Counter(
        window for text in texts.values() for window in windows(words(text), k)
    )
    rows = []
    for doc_id, text in texts.items():
        tokens = words(text)
        repeated_positions = _find_covered_positions(
            tokens, k, lambda window: counts[window] > 1
        )
        retained_tokens = [
            token for pos, token in enumerate(tokens) if pos not in repeated_positions
        ]
        rows.append(
            (
                doc_id,
                len(tokens),
                len(repeated_positions),
                sha256(" ".join(retained_tokens)),
            )
        )
    return rows


def find_validated_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        products = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(product, 10)) for product in products) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_repeated_lines(texts: Texts) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line.strip(WHITESPACE))].add(doc_id)
    min_doc_ids = {
        key: min(ids) for key, ids in doc_ids_by_line.items() if len(key) >= 10
    }
    rows = []
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if min_doc_ids.get(lower(line.strip(WHITESPACE)), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                sha256("\n".join(retained_lines)),
            )
        )
    return rows


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def find_near_duplicate_groups(
    texts: Texts, width: int = 3, threshold: str = "0.85"
) -> list[tuple]:
    tokens = {doc_id: words(lower(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(windows(seq, min(width, len(seq)))) if seq else set()
        for doc_id, seq in tokens.items()
    }
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= min_jaccard * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]
