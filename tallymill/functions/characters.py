"""Character-level string functions. Characters are Unicode code points, and nulls propagate.

Each function needs a stateful scan, which built-in expressions can only emulate with one array
element or row per character, so they are implemented as small Python Arrow UDFs.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_VECTORIZED_PASSES = 8
_CHUNK_CHARACTERS = 1 << 19


def remove_runs(text: Column, run_length: int) -> Column:
    """Remove character runs, making as many passes as the text has distinct characters.

    Each pass visits the characters in order of first occurrence and deletes their runs of length
    `run_length`. Runs may remain after the final pass.
    """
    return _apply_text_udf(
        partial(_remove_runs, run_length=run_length), pa.string(), text
    )


def remove_runs_fully(text: Column, run_length: int) -> Column:
    """Repeatedly remove runs of `run_length` identical characters until none remain."""
    return _apply_text_udf(
        partial(_remove_runs_with_stack, run_length=run_length), pa.string(), text
    )


def covering_span(text: Column) -> Column:
    """Return the length of the shortest substring containing all the text's distinct characters."""
    return _apply_text_udf(_min_covering_window_length, pa.int32(), text)


def _apply_text_udf(
    func: Callable[[str], object], result_type: pa.DataType, text: Column
) -> Column:
    # Yield results in chunks: a whole batch's results would take several times its size in memory.
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(batch):
                results = [None if text is None else func(text) for text in chunk]
                yield pa.array(results, result_type)

    return arrow_udf(process_batches, from_arrow_type(result_type))(text)


def _iter_chunks(batch: pa.Array) -> Iterator[list[str | None]]:
    """Yield whole strings in order, in chunks of about `_CHUNK_CHARACTERS` characters."""
    chunk, char_count = [], 0
    for value in batch:
        chunk.append(value.as_py())
        char_count += len(chunk[-1] or "")
        if char_count >= _CHUNK_CHARACTERS:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def _find_run_starts(codes: np.ndarray, run_length: int) -> np.ndarray:
    """Return the start indices of runs of `run_length` identical characters. Runs may overlap."""
    num_windows = max(len(codes) - run_length + 1, 0)
    is_run_start = np.ones(num_windows, dtype=bool)
    for offset in range(1, run_length):
        is_run_start &= codes[offset : offset + num_windows] == codes[:num_windows]
    return np.flatnonzero(is_run_start)


def _remove_runs(text: str, run_length: int) -> str:
    if run_length < 1 or not _find_run_starts(_to_code_points(text), run_length).size:
        return text
    runs = [character * run_length for character in dict.fromkeys(text)]
    for _ in runs:
        for run in runs:
            text = text.replace(run, "")
        if not _find_run_starts(_to_code_points(text), run_length).size:
            break
    return text


def _remove_runs_with_stack(text: str, run_length: int) -> str:
    if run_length < 1:
        return text
    # Natural-language text converges in a few vectorised passes. Deeply nested runs would need one
    # pass per level, so fall back to a stack, which takes linear time on any input.
    codes = _to_code_points(text)
    for _ in range(_MAX_VECTORIZED_PASSES):
        if not _find_run_starts(codes, run_length).size:
            return codes.tobytes().decode("utf-32-le")
        run_starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        codes = np.repeat(
            codes[run_starts], np.diff(run_starts, append=len(codes)) % run_length
        )
    stack: list[list[int]] = []
    for code in codes.tolist():
        if stack and stack[-1][0] == code:
            stack[-1][1] += 1
        else:
            stack.append([code, 1])
        if stack[-1][1] == run_length:
            stack.pop()
    return "".join(chr(code) * count for code, count in stack)


def _min_covering_window_length(text: str) -> int:
    if not text:
        return 0
    codes = _to_code_points(text)
    # Downcast first: NumPy uses a linear-time radix sort for narrow integer types.
    sorted_indices = np.argsort(
        codes.astype(np.min_scalar_type(codes.max())), kind="stable"
    )
    is_repeat = codes[sorted_indices[1:]] == codes[sorted_indices[:-1]]
    next_occurrence = np.full(len(codes), len(codes))
    next_occurrence[sorted_indices[:-1][is_repeat]] = sorted_indices[1:][is_repeat]
    max_first_occurrence = sorted_indices[np.append(True, ~is_repeat)].max()
    # A window must extend to the latest first occurrence of any character, and to the next
    # occurrence of every character before the window's start.
    window_ends = np.maximum.accumulate(
        np.append(max_first_occurrence, next_occurrence[:-1])
    )
    window_ends = window_ends[window_ends < len(codes)]
    return int((window_ends - np.arange(len(window_ends))).min()) + 1
