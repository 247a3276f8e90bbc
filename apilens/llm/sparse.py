"""Sparse matrices in compressed rows, and their product row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """Row i has ``values[starts[i]:starts[i + 1]]`` in the columns of the same places."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def ones(cls, sizes: np.ndarray, columns: np.ndarray) -> Rows:
        """Rows of so many entries each, all of them 1."""
        return cls(np.concatenate([[0], np.cumsum(sizes)]), columns, np.ones(len(columns), np.int64))

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def product_sizes(left: Rows, right: Rows) -> np.ndarray:
    """How many terms each row of the product of ``left`` and ``right`` adds up, without making them."""
    terms = np.concatenate([[0], np.cumsum(np.diff(right.starts)[left.columns])])
    return terms[left.starts[1:]] - terms[left.starts[:-1]]


def row_products(left: Rows, right: Rows) -> Rows:
    """The product of two matrices by Gustavson's method.

    Each row of ``left`` calls up the rows of ``right`` that its columns name, and
    adds up, by column, what these hold times its own values.
    """
    begins = right.starts[left.columns]
    many = right.starts[left.columns + 1] - begins
    ends = np.cumsum(many)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + many, many)
    row, column = np.repeat(left.row_of_entries(), many), right.columns[at]
    value = np.repeat(left.values, many) * right.values[at]
    back = (row[1:] == row[:-1]) & (column[1:] < column[:-1])
    if back.any():
        order = np.lexsort((column, row))
        row, column, value = row[order], column[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    first = np.flatnonzero(new)
    summed = np.add.reduceat(value, first) if len(first) else value
    starts = np.searchsorted(row[first], np.arange(len(left.starts)))
    return Rows(starts, column[first], summed)
