"""Executor-side computations on one tile of the correlation matrix, covering a pair of symbol blocks."""

import io
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Floating-point tolerance: returns count as constant if their variance is below this fraction of their mean square.
_FLAT = 1e-12

# Number of minutes converted to dense matrices per batch.
_STRETCH = 2_048

RANK_DECIMALS = 9


@dataclass
class _Cells:
    """A block's returns in sparse coordinate format, indexed by tile row and minute and sorted by minute."""

    minutes: np.ndarray
    rows: np.ndarray
    returns: np.ndarray

    @classmethod
    def of_days(cls, days: pd.DataFrame, symbols: pd.Index) -> "_Cells":
        rows = np.repeat(symbols.get_indexer(days["symbol"]), days["minutes"].map(len))
        minutes, returns = (
            np.concatenate(days[name].tolist()) for name in ("minutes", "returns")
        )
        order = np.argsort(minutes)
        return cls(minutes[order], rows[order], returns[order])

    def dense(self, minutes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty row indices, zero-filled returns and 0/1 presence mask for sorted ``minutes``."""
        time_slice = slice(
            *np.searchsorted(self.minutes, [minutes[0], minutes[-1] + 1])
        )
        columns = np.searchsorted(minutes, self.minutes[time_slice])
        is_requested = minutes[columns] == self.minutes[time_slice]
        active_rows, rows = np.unique(
            self.rows[time_slice][is_requested], return_inverse=True
        )
        values, presence_mask = np.zeros((2, len(active_rows), len(minutes)))
        indices = rows, columns[is_requested]
        values[indices], presence_mask[indices] = (
            self.returns[time_slice][is_requested],
            1.0,
        )
        return active_rows, values, presence_mask


@dataclass
class Tile:
    """Sufficient statistics per left/right symbol pair: sums of 1, x, y, x*x, y*y and x*y over common minutes."""

    left: pd.Index
    right: pd.Index
    sums: np.ndarray

    @classmethod
    def blank(cls, left: Iterable[str] = (), right: Iterable[str] = ()) -> "Tile":
        left, right = (
            pd.Index(sorted(set(symbols)), dtype=object) for symbols in (left, right)
        )
        return cls(left, right, np.zeros((6, len(left), len(right))))

    @classmethod
    def of_days(cls, left: pd.DataFrame, right: pd.DataFrame) -> "Tile":
        """Build a tile from ``(symbol, minutes, returns)`` rows, multiplying in batches of common minutes."""
        tile = cls.blank(left["symbol"], right["symbol"])
        if left.empty or right.empty:
            return tile
        left_cells = _Cells.of_days(left, tile.left)
        right_cells = _Cells.of_days(right, tile.right)
        common_minutes = np.intersect1d(left_cells.minutes, right_cells.minutes)
        for start in range(0, len(common_minutes), _STRETCH):
            rows, x, has_x = left_cells.dense(common_minutes[start : start + _STRETCH])
            columns, y, has_y = right_cells.dense(
                common_minutes[start : start + _STRETCH]
            )
            factors = (
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            )
            for total, (left_factor, right_factor) in zip(tile.sums, factors):
                total[np.ix_(rows, columns)] += left_factor @ right_factor.T
        return tile

    @classmethod
    def of_parts(cls, batches: Iterable[pd.DataFrame]) -> "Tile":
        """Merge partial sums serialised by :meth:`as_part`, which may cover different symbols."""
        tile = cls.blank()
        for batch in batches:
            for part in batch.itertuples():
                merged = cls.blank([*tile.left, *part.left], [*tile.right, *part.right])
                merged._add(tile.left, tile.right, tile.sums)
                merged._add(part.left, part.right, np.load(io.BytesIO(part.sums)))
                tile = merged
        return tile

    def as_part(self) -> pd.DataFrame:
        buffer = io.BytesIO()
        np.save(buffer, self.sums)
        return pd.DataFrame(
            {
                "left": [list(self.left)],
                "right": [list(self.right)],
                "sums": [buffer.getvalue()],
            }
        )

    def correlations(self, min_minutes: int) -> np.ndarray:
        """Return pairwise Pearson correlations, with NaN for self-pairs, insufficient overlap or constant returns."""
        n, x, y, xx, yy, xy = self.sums
        scaled_var_x = n * xx - x * x
        scaled_var_y = n * yy - y * y
        is_valid = (
            (n >= min_minutes)
            & (scaled_var_x > _FLAT * n * xx)
            & (scaled_var_y > _FLAT * n * yy)
        )
        denominator = np.sqrt(np.where(is_valid, scaled_var_x * scaled_var_y, np.nan))
        matrix = np.clip((n * xy - x * y) / denominator, -1.0, 1.0)
        if self._is_diagonal():
            matrix = np.triu(matrix, 1) + np.triu(matrix, 1).T
            np.fill_diagonal(matrix, np.nan)
        return matrix

    def best_peers(self, count: int, min_minutes: int) -> pd.DataFrame:
        """Return each symbol's ``count`` most correlated peers within this tile."""
        matrix = self.correlations(min_minutes)
        minute_counts = self.sums[0].astype(np.int64)
        views = [(self.left, self.right, matrix, minute_counts)]
        if not self._is_diagonal():
            views.append((self.right, self.left, matrix.T, minute_counts.T))
        return pd.concat(
            [_select_top_peers(*view, count) for view in views], ignore_index=True
        )

    def linked_symbols(self, threshold: float, min_minutes: int) -> pd.DataFrame:
        """Return each linked symbol's degree and the smallest symbol in its connected component within this tile."""
        symbols = self.left.union(self.right).sort_values()
        adjacency = np.zeros((len(symbols), len(symbols)), dtype=bool)
        adjacency[
            np.ix_(symbols.get_indexer(self.left), symbols.get_indexer(self.right))
        ] = (self.correlations(min_minutes) >= threshold)
        src, dst = np.nonzero(adjacency | adjacency.T)
        roots = np.arange(len(symbols))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        linked_nodes, degrees = np.unique(src, return_counts=True)
        return pd.DataFrame(
            {
                "symbol": symbols[linked_nodes],
                "root": symbols[roots[linked_nodes]],
                "links": degrees,
            }
        )

    def _add(self, left: Iterable[str], right: Iterable[str], sums: np.ndarray) -> None:
        self.sums[
            :, *np.ix_(self.left.get_indexer(left), self.right.get_indexer(right))
        ] += sums

    def _is_diagonal(self) -> bool:
        return self.left.equals(self.right)


def _select_top_peers(
    symbols: pd.Index,
    peers: pd.Index,
    matrix: np.ndarray,
    minutes: np.ndarray,
    count: int,
) -> pd.DataFrame:
    scores = np.round(matrix, RANK_DECIMALS)
    # Peers are already sorted and NaN sorts last, so a stable sort breaks ties by ascending peer name.
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(scores, top_indices, axis=1)))
    indices = rows, top_indices[rows, ranks]
    return pd.DataFrame(
        {
            "symbol": symbols[indices[0]],
            "peer": peers[indices[1]],
            "common_minutes": minutes[indices],
            "correlation": matrix[indices],
            "merit": scores[indices],
        }
    )
