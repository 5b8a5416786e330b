"""Find unquoted delimiters in a chunk of CSV or JSON without parsing it."""

from __future__ import annotations

import numpy as np

_NESTING_DELTAS = np.zeros(256, np.int8)
_NESTING_DELTAS[list(b"[{")], _NESTING_DELTAS[list(b"]}")] = 1, -1


def _find_odd_length_runs(
    data: np.ndarray, character: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the odd-length runs of a character."""
    offsets = np.flatnonzero(data == ord(character))
    run_start_idx = np.flatnonzero(np.diff(offsets, prepend=-2) > 1)
    lengths = np.diff(run_start_idx, append=len(offsets))
    starts = offsets[run_start_idx[lengths % 2 == 1]]
    return starts, starts + lengths[lengths % 2 == 1]


def find_csv_line_ends(
    chunk: bytes, preceding: bytes, starts_quoted: bool
) -> tuple[np.ndarray, bool]:
    """Return the offsets of unquoted line breaks, and whether the chunk ends inside quotes.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open quoted value, or otherwise
    opens one if it starts a field. After an odd-length run anywhere else, such as the inch mark in ``5" pipe``, the
    state is therefore always unquoted.
    """
    data = np.frombuffer(chunk, np.uint8)
    run_starts, _ = _find_odd_length_runs(data, '"')
    starts_field = np.isin(
        np.where(run_starts > 0, data[run_starts - 1], (preceding or b"\n")[-1]),
        list(b",\r\n"),
    )
    run_numbers = np.arange(1, len(run_starts) + 1)
    last_reset = np.maximum.accumulate(np.where(starts_field, 0, run_numbers))
    in_quotes = np.append(
        starts_quoted,
        (run_numbers - last_reset + (starts_quoted & (last_reset == 0))) % 2 == 1,
    )
    line_breaks = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    return line_breaks[~in_quotes[np.searchsorted(run_starts, line_breaks)]], bool(
        in_quotes[-1]
    )


def find_json_brackets(
    chunk: bytes, starts_quoted: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Find the brackets and braces outside JSON strings.

    Return their offsets, their nesting deltas (1 or -1), and whether the chunk ends inside a string.
    """
    data = np.frombuffer(chunk, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    quotes = quotes[~np.isin(quotes, _find_odd_length_runs(data, "\\")[1])]
    offsets = np.flatnonzero(_NESTING_DELTAS[data])
    offsets = offsets[np.searchsorted(quotes, offsets) % 2 == starts_quoted]
    return (
        offsets,
        _NESTING_DELTAS[data[offsets]].astype(np.int64),
        len(quotes) % 2 != starts_quoted,
    )
