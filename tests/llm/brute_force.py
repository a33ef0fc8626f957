"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import os
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import xxhash
from tokenizers import Tokenizer

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(texts: Sequence[str | None], path: str) -> list[int]:
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[n : n + shingle_words]), 42)
            for n in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def hamming_classes(fingerprints: Sequence[int], max_distance: int) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component of the Hamming distance graph."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    is_close = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels,
        new_labels := np.where(is_close, labels, len(values)).min(
            axis=1, initial=len(values)
        ),
    ):
        labels = new_labels
    return labels


def find_secrets(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def min_edit_distance(query: Sequence, words: Sequence) -> int:
    """Return the minimum edit distance between ``query`` and any contiguous subsequence of ``words``."""
    words, positions = np.array(words), np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, int)
    for n, word in enumerate(query, 1):
        row = np.r_[n, np.minimum(row[1:] + 1, row[:-1] + (words != word))]
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def smallest_capacity(sizes: Sequence[int], n_shards: int) -> int:
    offsets = list(accumulate(sizes, initial=0))

    @cache
    def solve(start: int, shards_left: int) -> int:
        if shards_left == 1:
            return offsets[-1] - offsets[start]
        return min(
            max(offsets[end] - offsets[start], solve(end, shards_left - 1))
            for end in range(start, len(offsets))
        )

    return solve(0, n_shards)


def enumerate_repairs(
    turns: str, rerole: int, delete: int, insert: int, truncated: int
) -> Iterator[tuple[int, str]]:
    """Yield the cost and edit script of every repair giving valid roles with at most two consecutive insertions."""

    def search(
        remaining: str, roles: str, cost: int, edits: str
    ) -> Iterator[tuple[int, str]]:
        if not re.fullmatch("s?(ua)*u?", roles) or edits.endswith("III"):
            return
        if not remaining and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits
        for role in "ua":
            yield from search(remaining, roles + role, cost + insert, edits + "I")
        if remaining:
            yield from search(remaining[1:], roles, cost + delete, edits + "D")
        if remaining and remaining[0] != "-":
            for op, role, op_cost in (
                ("K", remaining[0].lower(), 0),
                ("R", "u", rerole),
                ("R", "a", rerole),
            ):
                yield from search(
                    remaining[1:],
                    roles + role,
                    cost + op_cost + truncated * remaining[0].isupper(),
                    edits + op,
                )

    return search(turns, "", 0, "")


def min_cost_repair(
    turns: str, rerole=3, delete=4, insert=3, truncated=3
) -> tuple[int, str]:
    """Return the minimum of ``enumerate_repairs``, using dynamic programming over position and previous role."""

    @cache
    def repair_suffix(pos: int, prev_role: str, n_inserted: int) -> tuple[float, str]:
        turn, steps = turns[pos : pos + 1], [
            ("I", role, insert) for role in "ua" if n_inserted < 2
        ]
        if turn not in ("", "-"):
            turn_steps = (
                ("K", turn.lower(), 0),
                ("R", "u", rerole),
                ("R", "a", rerole),
            )
            steps += [
                (op, role, op_cost + truncated * turn.isupper())
                for op, role, op_cost in turn_steps
            ]
        valid_steps = [
            step
            for step in steps
            if prev_role + step[1] in ("s", "u", "su", "ua", "au")
        ]
        candidates = [(0 if not turn and prev_role in ("", "a") else math.inf, "")]
        for op, role, op_cost in valid_steps + [("D", prev_role, delete)] * bool(turn):
            cost, edits = (
                repair_suffix(pos, role, n_inserted + 1)
                if op == "I"
                else repair_suffix(pos + 1, role, 0)
            )
            candidates.append((op_cost + cost, op + edits))
        return min(candidates)

    return repair_suffix(0, "", 0)


def repair_conversation(rows: Sequence[tuple]) -> tuple[list, list[tuple[str, str]]]:
    """Return the summary metrics and repaired turns for one conversation's (turn, role, text) rows."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    messages = [row[2:] for row in sorted_rows]
    turn_numbers = {turn for turn, *_ in rows} - {None}
    defects = []
    for pos, (role, text) in enumerate(messages):
        last_char = text.rstrip(string.whitespace)[-1:]
        defects.append(
            "b"
            if not last_char
            else (
                "d"
                if (role, text) in messages[:pos]
                else "" if last_char in ".!?" else "t"
            )
        )
    role_codes = [
        role[0] if role[:1] in ("s", "u", "a") else "x" for role, _ in messages
    ]
    turn_codes = (
        {"": code, "t": code.upper()}.get(defect, "-")
        for code, defect in zip(role_codes, defects)
    )
    cost, edits = min_cost_repair("".join(turn_codes))
    turns, message_iter = [], iter(messages)
    for op in edits:
        role, text = (None, "") if op == "I" else next(message_iter)
        if op != "D":
            turns.append(
                (
                    (
                        role
                        if op == "K"
                        else "assistant" if turns and turns[-1][0][0] == "u" else "user"
                    ),
                    text,
                )
            )
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_codes)
    )
    return [
        n_missing,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        edits,
        sha256("\n".join(map(":".join, turns))),
    ], turns


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(row: Mapping) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(digests: list[str], fan_out: int) -> tuple[str, list[tuple]]:
    """Return the Merkle root and each digest's inclusion proof (its left and right siblings at every level)."""
    if len(digests) == 1:
        return digests[0], [()]
    groups = [
        digests[start : start + fan_out] for start in range(0, len(digests), fan_out)
    ]
    root, parent_proofs = merkle_tree(
        [sha256("".join(group)) for group in groups], fan_out
    )
    steps = (
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    )
    return root, [
        (step, *parent_proof)
        for group_steps, parent_proof in zip(steps, parent_proofs)
        for step in group_steps
    ]


def merkle_entries(rows: Sequence[Mapping], fan_out: int) -> list[tuple]:
    """Return each row's id, leaf hash, source subroot, root and inclusion proof."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"] is not None, (row["source"] or "").encode()].append(
            (row["doc_id"], merkle_leaf(row))
        )
    leaves = [
        sorted(group, key=lambda leaf: (leaf[0] is not None, *leaf))
        for _, group in sorted(by_source.items())
    ]
    trees = [merkle_tree([digest for _, digest in group], fan_out) for group in leaves]
    root, subroot_proofs = (
        merkle_tree([subroot for subroot, _ in trees], fan_out) if rows else (None, [])
    )
    return [
        (*leaf, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            leaves, trees, subroot_proofs
        )
        for leaf, proof in zip(group, proofs)
    ]


def base_statistics(text: str | None) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(string.whitespace)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def licence_detections(
    text: str | None, signatures: Sequence
) -> list[tuple[int, int, int]]:
    """Return the (first word, last word, rule) indices of matches not fully covered by higher-ranked matches.

    Every rule is evaluated, with no gating.
    """
    words = re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    normalised_text = "".join(f" {word}" for word in words)
    hits = {}
    for rule_no, rule in enumerate(signatures):
        for match in _compile_word_pattern(rule.pattern).finditer(normalised_text):
            start = normalised_text.count(" ", 0, match.start())
            end = normalised_text.count(" ", 0, match.end())
            hits[start, end - 1, rule_no] = rule.priority, end - start, -rule_no

    def is_covered(pos: int, hit: tuple) -> bool:
        return any(
            other[0] <= pos <= other[1] and hits[other] > hits[hit] for other in hits
        )

    return sorted(
        hit
        for hit in hits
        if not all(is_covered(pos, hit) for pos in range(hit[0], hit[1] + 1))
    )


@cache
def _compile_word_pattern(pattern: str) -> re.Pattern:
    return re.compile(f" (?:{pattern.replace('_', '[^ ]++')})(?![^ ])")
