"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(tokens: list[str], n: int) -> list[tuple]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float = 1.5, max_copies: int = 2
) -> dict:
    targets, pending, remaining = {}, set(sizes), budget * sum(sizes.values())
    while pending:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            source: max_copies * sizes[source]
            for source in shares
            if shares[source] > max_copies * sizes[source]
        }
        targets |= capped or shares
        pending -= set(targets)
        remaining -= sum(capped.values())
    return targets


def compute_text_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def compute_unigram_scores(
    texts: list[str | None], held_out: list[bool]
) -> list[tuple[int, int, int, float]]:
    """Return (token count, known token count, training token count, add-one smoothed log10 probability) per text."""
    docs = [[*words(lowercase_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for doc, is_held_out in zip(docs, held_out, strict=True)
        if not is_held_out
        for token in doc
    )
    total, vocab_size = counts.total(), len(counts)
    return [
        (
            len(doc),
            sum(token in counts for token in doc),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + vocab_size + 1))
                for token in doc
            ),
        )
        for doc in docs
    ]


def shingles(text: str | None) -> set[tuple]:
    tokens = words(lowercase_ascii(text))
    return set(ngrams(tokens, min(len(tokens), 5))) if tokens else set()


def components(nodes: set[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def near_duplicate_components(
    texts: dict[int, str | None], percent: int
) -> dict[int, int]:
    """Group near-duplicates by computing the exact Jaccard similarity of every pair of texts that share a shingle."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in pairs}
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)
    ]
    return components(set(texts), edges)


def compute_contamination(
    texts: list[str | None], items: list[tuple], window: int = 10
) -> list[tuple[int, int, set]]:
    """Return (word count, contaminated word count, matched benchmark item IDs) per text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    gram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for gram in ngrams(tokens, min(len(tokens), window)) if tokens else []:
            gram_index[gram].add(item_id)
    lengths, results = set(map(len, gram_index)), []
    for tokens in map(tokenize, texts):
        hits = [
            (start, gram)
            for n in lengths
            for start, gram in enumerate(ngrams(tokens, n))
            if gram in gram_index
        ]
        covered = {
            start + offset for start, gram in hits for offset in range(len(gram))
        }
        results.append(
            (
                len(tokens),
                len(covered),
                {item_id for _, gram in hits for item_id in gram_index[gram]},
            )
        )
    return results


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assign_re = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            (m.start(), 0, "assign", m.end())
            for m in re.finditer(assign_re, lowercase_ascii(text))
            if len(m[2]) >= 8
        ),
        *(
            (m.start(), 1, "access", m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 16
        ),
        *(
            (m.start(), 2, "hex", m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 32
        ),
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
