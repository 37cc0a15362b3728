"""License scans: which license notices does a document carry?

Overlapping windows of a document's word shingles get MinHash values; a
window that shares one with a template of license terms retrieves it, and the
share of the template's shingles inside the window decides. Notices that name
their license are read by the name instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from transitwx.llm.hashing import mixed, shingles, word_chunks
from transitwx.llm.licence_names import MENTION, named_licences
from transitwx.session import table_path

#: The opening terms of licenses that are given in full without being named.
TEMPLATES = {
    "MIT (terms)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD (terms)": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "ISC (terms)": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "BSL-1.0 (terms)": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit",
    "Zlib (terms)": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
    "alter it and redistribute it freely, subject to the following restrictions",
    "Unlicense (terms)": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software",
}
#: A notice inside a window of 1.5 times its shingles shares one of so many MinHash values, each with
#: probability 0.6 or more: one notice in 60,000 is missed.
BANDS = 12
MIN_CONTAINMENT = 0.8
_SEEDS = mixed(np.arange(100, 100 + BANDS, dtype=np.uint64))
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _template_shingles(templates: dict[str, str]) -> dict[str, np.ndarray]:
    names = list(templates)
    [words] = word_chunks(pa.array([templates[n].lower() for n in names]))
    hashes, text = shingles(words)
    return {n: np.unique(hashes[text == i]) for i, n in enumerate(names)}


def _minima(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest hash under each seed in each window [start, end), one row per seed."""
    spans = np.stack([start, end], axis=1).ravel()
    padded = np.append(hashes, np.uint64(0))
    return np.stack([np.minimum.reduceat((padded ^ s) * _ODD, spans)[::2] for s in _SEEDS])


def _found(hashes: np.ndarray, text: np.ndarray, templates: dict[str, np.ndarray]) -> set[tuple[int, str]]:
    """Pairs (text index, template name) of verified notices in a chunk."""
    pairs: set[tuple[int, str]] = set()
    known = np.concatenate([np.zeros(0, np.uint64), *templates.values()])
    marked = np.zeros(1 << 16, bool)
    marked[known >> np.uint64(48)] = True
    likely = np.flatnonzero(marked[hashes >> np.uint64(48)])
    # Texts without any shingle of a template hold none.
    some = np.isin(text, text[likely[np.isin(hashes[likely], known)]])
    hashes, text = hashes[some], text[some]
    if not len(hashes):
        return pairs
    first = np.flatnonzero(np.diff(text, prepend=-1))
    length = np.diff(np.append(first, len(text)))
    for size in sorted({len(t) for t in templates.values()}):
        width, stride = size + max(1, size // 2), max(1, size // 2)
        count = 1 + np.maximum(0, -(-(length - width) // stride))
        start = np.repeat(first, count) + stride * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
        end = np.minimum(start + width, np.repeat(first + length, count))
        minima = _minima(hashes, start, end)
        for name, template in templates.items():
            if len(template) != size:
                continue
            wanted = _minima(template, np.array([0]), np.array([size]))
            for w in np.flatnonzero((minima == wanted).any(axis=0)):
                inside = np.isin(template, hashes[start[w] : end[w]]).mean()
                if inside >= MIN_CONTAINMENT:
                    pairs.add((int(text[start[w]]), name))
    return pairs


def find_licences(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Every document's doc_id and the sorted names of the license notices it carries.

    Terms of ``templates`` count by their names there, named licenses by SPDX
    identifier. One row per input row; a null or empty text carries none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _template_shingles(templates)
        for batch in batches:
            names: list[list[str]] = [[] for _ in range(batch.num_rows)]
            lowered = pc.utf8_lower(batch.column(1))
            for i in np.flatnonzero(pc.match_substring_regex(lowered, MENTION).fill_null(False)):
                names[i] += named_licences(batch.column(1)[int(i)].as_py(), lowered[int(i)].as_py())
            for words in word_chunks(lowered):
                hashes, text = shingles(words)
                if len(hashes):
                    for i, name in _found(hashes, text, known):
                        names[words.rows[i]].append(name)
            found = pa.array([sorted(n) for n in names], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "licences"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, licences array<string>")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every stored document."""
    return find_licences(spark.read.parquet(table_path(data_dir, "documents")))
