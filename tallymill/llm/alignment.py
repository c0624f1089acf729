"""Bit-parallel sequence comparison for candidate pairs generated by Spark."""

from collections.abc import Hashable, Sequence
from functools import lru_cache
from os.path import commonprefix

import numpy as np


def edit_distance(left: str, right: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds `max_distance`.

    Uses the banded variant (Hyyrö, 2003) of Myers' algorithm. Each bit represents a diagonal within
    `max_distance` of the main one. The band moves down one row per character of the shorter string.
    """
    shorter, longer = sorted((left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return None
    for _ in ("prefix", "suffix"):
        common_length = len(commonprefix([shorter, longer]))
        shorter = shorter[common_length:][::-1]
        longer = longer[common_length:][::-1]

    band_mask = (1 << 2 * max_distance + 1) - 1
    target_bit = 1 << max_distance + distance
    vert_neg = (1 << max_distance) - 1
    vert_pos = band_mask ^ vert_neg
    # Per character: the bitmask of matching band rows and the column at which it was last updated.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = match_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-max_distance, len(shorter)):
        next_char = longer[column + max_distance : column + max_distance + 1]
        match_masks[next_char] = (
            get_match_mask(next_char, column) | 1 << 2 * max_distance,
            column,
        )
        if column < 0:
            continue
        matches = get_match_mask(shorter[column], column)
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & target_bit
        if distance > max_distance:
            return None
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = horiz_pos & diag_zero >> 1
        vert_pos = (horiz_neg | ~(horiz_pos | diag_zero >> 1)) & band_mask
    return distance


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return a longest common subsequence as (index in `left`, index in `right`) pairs.

    Uses Hirschberg's algorithm to keep memory usage linear.
    """
    common_values = set(left) & set(right)
    return _hirschberg_align(
        *(
            [item for item in enumerate(side) if item[1] in common_values]
            for side in (left, right)
        )
    )


def _hirschberg_align(left: list[tuple], right: list[tuple]) -> list[tuple[int, int]]:
    left_seq, right_seq = ([value for _, value in side] for side in (left, right))
    if left_seq == right_seq or not left_seq or not right_seq:
        return [
            (left_idx, right_idx) for (left_idx, _), (right_idx, _) in zip(left, right)
        ]
    if len(left_seq) == 1:
        return (
            [(left[0][0], right[right_seq.index(left_seq[0])][0])]
            if left_seq[0] in right_seq
            else []
        )
    mid = len(left_seq) // 2
    scores = (
        _compute_lcs_lengths(left_seq[:mid], right_seq)
        + _compute_lcs_lengths(left_seq[mid:][::-1], right_seq[::-1])[::-1]
    )
    split = scores.argmax()
    return _hirschberg_align(left[:mid], right[:split]) + _hirschberg_align(
        left[mid:], right[split:]
    )


def _compute_lcs_lengths(left: list, right: list) -> np.ndarray:
    """Return the longest common subsequence length between `left` and each prefix of `right`."""
    positions: dict[Hashable, list[int]] = {}
    for pos, value in enumerate(right):
        positions.setdefault(value, []).append(pos)
    get_match_mask = lru_cache(1024)(
        lambda value: sum(1 << pos for pos in positions.get(value, ()))
    )
    unmatched = full_mask = (1 << len(right)) - 1
    for value in left:
        matched = unmatched & get_match_mask(value)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    bits = np.frombuffer(f"{full_mask ^ unmatched:0{len(right)}b}0".encode(), np.uint8)
    return np.cumsum(bits[::-1] == ord("1"))
