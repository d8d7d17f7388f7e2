"""Track CSV quote state across lines, within the task that scans them.

A window function would require shuffling and sorting every line. Instead, a few numbers per line are passed to a
Python worker in scan order, and the text itself stays in the JVM.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Each split is parsed speculatively from both start states. The value is whether it starts inside quotes.
START_STATES = {"outside": False, "inside": True}

_PARSE_STATE_DDL = "struct<begins_inside: boolean, ends_inside: boolean, ends_record: boolean, ended_before: long>"
_LINE_STATE_DDL = f"position long, bytes_before long, outside {_PARSE_STATE_DDL}, inside {_PARSE_STATE_DDL}"


def compute_line_state(
    split: Column, opens: Column, stays_open: Column, is_blank: Column, size: Column
) -> Column:
    """Compute a line's index (`position`) and byte offset (`bytes_before`) in its split, and its parse states.

    `opens` and `stays_open` indicate whether the line ends inside quotes when it starts outside or inside them,
    respectively. There is one parse state for each of `START_STATES`, holding the `begins_inside`, `ends_inside` and
    `ends_record` flags and the number of records completed earlier in the split (`ended_before`).
    """
    # The UDF is stateful across lines, so Catalyst must not push filters below it or evaluate it twice.
    return arrow_udf(_track_quote_states, _LINE_STATE_DDL).asNondeterministic()(
        split, opens, stays_open, is_blank, size
    )


def _track_quote_states(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    current_split, scanner = None, None
    for batch in batches:
        splits, *line_attrs = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        line_states = []
        for start, end in pairwise(
            [0, *np.flatnonzero(splits[1:] != splits[:-1]) + 1, len(splits)]
        ):
            if splits[start] != current_split:
                current_split = splits[start]
                scanner = _SplitScanner()
            line_states.append(scanner.read(*(attr[start:end] for attr in line_attrs)))
        yield pa.concat_arrays(line_states)


class _SplitScanner:
    """Tracks quote state and running totals across the batches of one split."""

    def __init__(self) -> None:
        self._is_inside = dict(START_STATES)
        self._totals = Counter()

    def read(
        self,
        opens: np.ndarray,
        stays_open: np.ndarray,
        is_blank: np.ndarray,
        sizes: np.ndarray,
    ) -> pa.Array:
        fields = {
            "position": self._before("lines", np.ones_like(sizes)),
            "bytes_before": self._before("bytes", sizes),
        }
        for start_state in START_STATES:
            in_quotes = _compute_quote_states(
                self._is_inside[start_state], opens, stays_open
            )
            self._is_inside[start_state], ends_record = (
                in_quotes[-1],
                ~in_quotes[1:] & ~is_blank,
            )
            fields[start_state] = _to_struct_array(
                begins_inside=in_quotes[:-1],
                ends_inside=in_quotes[1:],
                ends_record=ends_record,
                ended_before=self._before(start_state, ends_record),
            )
        return _to_struct_array(**fields)

    def _before(self, counter_name: str, increments: np.ndarray) -> np.ndarray:
        running_totals = self._totals[counter_name] + np.cumsum(
            increments, dtype=np.int64
        )
        self._totals[counter_name] = running_totals[-1]
        return running_totals - increments


def _compute_quote_states(
    starts_in_quotes: bool, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before the first line and after each line.

    A line where `opens` equals `stays_open` resets the state regardless of earlier lines. Each state is therefore the
    state at the last reset, toggled by every later line where `opens` is true and `stays_open` is false.
    """
    opens = np.insert(opens, 0, starts_in_quotes)
    stays_open = np.insert(stays_open, 0, starts_in_quotes)
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset_idx = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    return (opens ^ toggle_parity)[last_reset_idx] ^ toggle_parity


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
