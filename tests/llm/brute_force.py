"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def measurements(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := sliding_windows(words, 8))
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def build_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def find_similar_pairs(
    sets: dict[int, frozenset], min_jaccard_percent: int = 75
) -> list[tuple[int, int, int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    )
    pairs = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= min_jaccard_percent * union
    ]


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_duplicate_substrings(
    rows, window_size: int = 20
) -> list[tuple[int, int, int, str]]:
    """Return (doc_id, n_words, n_removed, deduplicated text) for each document."""
    seen, result = set(), []
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    ):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(sliding_windows(words, window_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def repeats(rows, window_size: int = 20) -> list[list[int]]:
    """Return [doc_id, start, end, source ID, source start] for each maximal repeated span with a contiguous source."""
    first_occurrence, spans = {}, []
    for doc_id, text in sorted(rows):
        expected_source = None
        for start, ngram in enumerate(sliding_windows(split_words(text), window_size)):
            source = first_occurrence.setdefault(ngram, (doc_id, start))
            if source == expected_source:
                spans[-1][2] += 1
            elif source != (doc_id, start):
                spans.append([doc_id, start, start + window_size, *source])
            expected_source = source != (doc_id, start) and (source[0], source[1] + 1)
    return spans


def find_validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    recognisers = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in recognisers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def best_fit_decreasing(lengths, capacity: int) -> int:
    """Return the number of bins used by best-fit-decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(capacity - length)
    return len(free_space)


def min_bin_count(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    next_states = {
        tuple(sorted([*free_space[:i], space - first, *free_space[i + 1 :]]))
        for i, space in enumerate([*free_space, capacity])
    }
    return min(
        min_bin_count(rest, capacity, state) for state in next_states if state[0] >= 0
    )


def repair_conversation(rows) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the repair report and the repaired (role, text) pairs for rows of (turn, role, text).

    Searches all edit scripts. Among partial scripts with the same role sequence, only the cheapest can be
    optimal, so the rest are pruned.
    """
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects = []
    for position, (_, role, text) in enumerate(rows):
        is_duplicate = (role, text) in [row[1:] for row in rows[:position]]
        last_char = "".join(split_words(text))[-1:]
        defects.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )

    def encode_roles(turns) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def extend_scripts(scripts, edits):
        candidates = [
            (cost + c, audit + a, turns + t)
            for cost, audit, turns in scripts
            for c, a, t in edits
        ]
        best_by_roles = {
            encode_roles(script[2]): script
            for script in sorted(candidates, reverse=True)
        }
        return [
            script
            for roles, script in best_by_roles.items()
            if re.fullmatch("s?(ua)*u?", roles)
        ]

    inserts = [(0, "", []), (3, "I", [("user", "")]), (3, "I", [("assistant", "")])]
    scripts = extend_scripts(extend_scripts([(0, "", [])], inserts), inserts)
    for (_, role, text), defect in zip(rows, defects):
        edits, penalty = [(4, "D", [])], 3 * (defect == "truncated")
        if defect not in ("blank", "duplicate"):
            edits += [
                (penalty, "K", [(role, text)]),
                *(
                    (3 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ),
            ]
        scripts = extend_scripts(
            extend_scripts(extend_scripts(scripts, edits), inserts), inserts
        )
    cost, audit, turns = min(
        script
        for script in scripts
        if re.fullmatch("(s?(ua)+)?", encode_roles(script[2]))
    )

    turn_numbers = {turn for turn, _, _ in rows} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au")
        for a, b in itertools.pairwise(rows)
    )
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return (
        n_missing_turns,
        *map(defects.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        audit,
        digest,
    ), turns


def audit_divergence(rows, n_terms: int = 200) -> list[tuple]:
    """Rank source pairs and over-represented terms by chi-squared divergence, for rows of (text, lang, source)."""
    term_counts = defaultdict(Counter)
    doc_freqs_by_lang = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs_by_lang[lang or ""].update(set(terms))

    result = []
    for lang, doc_freqs in doc_freqs_by_lang.items():
        vocabulary = [term for term, n in doc_freqs.items() if n >= 3]

        def to_smoothed_probs(counts: Counter) -> list[int]:
            total = sum(counts[term] + 1 for term in vocabulary)
            return [1 + 10**9 * (counts[term] + 1) // total for term in vocabulary]

        source_counts = {
            source: counts
            for (source_lang, source), counts in term_counts.items()
            if source_lang == lang
        }
        source_probs, lang_probs = {
            source: to_smoothed_probs(source_counts[source]) for source in source_counts
        }, to_smoothed_probs(sum(source_counts.values(), Counter()))
        for source, ps in source_probs.items():
            pairs = {
                item: sum((p - q) ** 2 // q for p, q in zip(ps, qs))
                for item, qs in source_probs.items()
            }
            del pairs[source]
            terms = {
                t: (p - q) ** 2 // q
                for t, p, q in zip(vocabulary, ps, lang_probs)
                if source_counts[source][t] and p > q
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, n_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                result += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, start=1)
                ]
    return result


def spark_hash(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64`` for the given byte-encoded values."""
    unsigned_hash = functools.reduce(
        lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42
    )
    return unsigned_hash - (unsigned_hash >> 63 << 64)


def shard_places(
    rows, n_shards: int, n_slots: int = 8192
) -> list[tuple[int, int, int]]:
    """Return the (doc_id, shard, position) assignments of an initial run, for rows of (doc_id, text)."""
    records = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    text_counts = Counter(text for _, text in records)
    mean_shard_size = sum(len(text) + 16 for _, text in records) / n_shards
    slots = defaultdict(list)
    for doc_id, text in records:
        is_hot_key = (
            text_counts[text] > 1
            and text_counts[text] * (len(text) + 16) > mean_shard_size
        )
        slot = spark_hash(struct.pack("<q", doc_id) if is_hot_key else text) % n_slots
        slots[slot].append((doc_id, len(text) + 16))

    slot_sizes = {slot: sum(size for _, size in docs) for slot, docs in slots.items()}
    shards = [[] for _ in range(n_shards)]
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        min(
            shards, key=lambda shard_slots: sum(map(slot_sizes.get, shard_slots))
        ).append(slot)
    ids_per_shard = (
        [doc_id for slot in sorted(shard_slots) for doc_id, _ in sorted(slots[slot])]
        for shard_slots in shards
    )
    return [
        (doc_id, shard, position)
        for shard, ids in enumerate(ids_per_shard)
        for position, doc_id in enumerate(ids)
    ]


def sample_mixture(rows, recipe) -> list[tuple[int, int]]:
    """Return (doc_id, epoch) for every sample, for rows of (doc_id, n_tokens, lang, source) with unique IDs."""
    leaves = defaultdict(list)
    for doc_id, n_tokens, lang, source in rows:
        leaves[recipe.domain_of_source.get(source, "general"), lang, source].append(
            (doc_id, n_tokens)
        )
    available_tokens = {leaf: sum(n for _, n in docs) for leaf, docs in leaves.items()}
    level_weights = (
        recipe.domain_weights,
        recipe.language_weights,
        recipe.source_weights,
    )

    def sample_node(node: tuple, budget: int):
        if node in leaves:
            for epoch in itertools.takewhile(lambda _: budget > 0, itertools.count()):
                salt = struct.pack("<q", recipe.seed), struct.pack("<q", epoch)
                for doc_id, n in sorted(
                    leaves[node],
                    key=lambda doc: spark_hash(*salt, struct.pack("<q", doc[0])),
                ):
                    if budget > 0:
                        budget -= n
                        yield doc_id, epoch
            return
        limits = Counter()
        for leaf in sorted(leaf for leaf in leaves if leaf[: len(node)] == node):
            limits[leaf[len(node)]] += int(available_tokens[leaf] * recipe.max_epochs)
        weights = {name: level_weights[len(node)].get(name, 1) for name in limits}
        quotas = dict.fromkeys(limits, Fraction(0))
        while (remaining := budget - sum(quotas.values())) and (
            unsaturated := [c for c in limits if quotas[c] < limits[c]]
        ):
            for child in unsaturated:
                quotas[child] = min(
                    limits[child],
                    quotas[child]
                    + remaining * weights[child] / sum(map(weights.get, unsaturated)),
                )
        rounded_up = sorted(quotas, key=lambda child: -(quotas[child] % 1))[
            : int(sum(q % 1 for q in quotas.values()))
        ]
        for child, quota in quotas.items():
            yield from sample_node((*node, child), int(quota) + (child in rounded_up))

    return list(
        sample_node((), round(recipe.budget_share * sum(available_tokens.values())))
    )


def bootstrap_spans(
    texts: list[str], seeds: dict[str, str], identifier_pattern: str
) -> list[set[tuple[str, int, int]]]:
    """Bootstrap spans from seeds of new entity types, assuming that no recogniser matches the texts."""
    mention_pattern = "|".join(
        [identifier_pattern, *(rf"\b{re.escape(seed)}\b" for seed in seeds)]
    )
    mentions = [list(re.finditer(mention_pattern, text)) for text in texts]
    values_by_context = defaultdict(set)
    for match in itertools.chain(*mentions):
        contexts = match.string[: match.start()][-64:], match.string[match.end() :][:64]
        before, after = (re.findall("[a-z]+", context.lower()) for context in contexts)
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2)):
            if n_before <= len(before) and n_after <= len(after):
                values_by_context[
                    (*before[len(before) - n_before :], "_", *after[:n_after])
                ].add(match[0])

    known, discovered = {}, {
        value: (1000, entity_type) for value, entity_type in seeds.items()
    }
    while discovered:
        known, discovered = known | discovered, {}
        for values in values_by_context.values():
            votes = [known[value] for value in values if value in known]
            weight, entity_type = max(
                (
                    (sum(c for c, t in votes if t == entity_type), entity_type)
                    for _, entity_type in votes
                ),
                default=(0, None),
            )
            if (
                sum(t == entity_type for _, t in votes) >= 3
                and (confidence := weight // (len(values) + 1)) >= 500
            ):
                discovered |= {
                    value: max(discovered.get(value, (0,)), (confidence, entity_type))
                    for value in values - known.keys()
                }
    return [
        {(known[match[0]][1], *match.span()) for match in matches if match[0] in known}
        for matches in mentions
    ]
