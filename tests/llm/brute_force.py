"""Brute-force reference implementations that compute each operator's expected output."""

from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import xxhash

from tests.llm.corpora import sort_distinct_documents


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def remove_repeated_spans(
    rows, tokenize: Callable, size: int, within_documents: bool
) -> dict:
    """Map each document to its remaining tokens and its maximal removed spans."""
    seen, results = set(), {}
    for document in sort_distinct_documents(rows):
        tokens, seen_in_doc, removed = tokenize(document[1]), set(), set()
        for start in range(len(tokens) - size + 1):
            window = tokens[start : start + size]
            if window in seen or within_documents and window in seen_in_doc:
                removed.update(range(start, start + size))
            seen_in_doc.add(window)
        seen |= seen_in_doc
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        remaining = [token for i, token in enumerate(tokens) if i not in removed]
        results[document] = remaining, list(zip(starts, ends))
    return results


def simhash(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_component_roots(items: Sequence, has_edge: Callable) -> list[int]:
    """Return the lowest index in each item's connected component."""
    roots = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if roots[a] != roots[b] and has_edge(items[a], items[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots


def removed_lines(rows, shingle_chars: int = 8) -> dict:
    """Map each document to its line numbers that cluster with an earlier line (Jaccard >= 0.8)."""
    sorted_docs = sort_distinct_documents(rows)
    lines = [
        (document, line_number, line)
        for document in sorted_docs
        for line_number, line in enumerate(document[1].split("\n"))
        if split_words(line)
    ]
    shingles = [
        {
            line[i : i + shingle_chars]
            for i in range(max(1, len(line) - shingle_chars + 1))
        }
        for _, _, line in lines
    ]
    roots = find_component_roots(
        shingles, lambda a, b: 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    removed = {document: [] for document in sorted_docs}
    for index, (document, line_number, _) in enumerate(lines):
        if roots[index] != index:
            removed[document].append(line_number)
    return removed


def compute_text_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def compute_source_targets(
    sizes: dict, total_share: float = 1.5, max_epochs: int = 2
) -> dict:
    """Allocate the budget by cyclic weights 3, 1, 2, redistributing any excess over source caps."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(names)}
    capped = {}
    while len(capped) < len(names):
        budget = total_share * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name for name in uncapped if targets[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped | targets
        capped |= {name: max_epochs * sizes[name] for name in over_cap}
    return capped


def best_matches(queries, candidates, k: int) -> list[tuple]:
    matches = []
    for query_id, query in {(vec_id, tuple(vector)) for vec_id, vector in queries}:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        matches += [
            (query_id, rank + 1, hit[1], -hit[0]) for rank, hit in enumerate(scored[:k])
        ]
    return matches
