import math
import random
from collections import defaultdict

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    encode_document,
    random_text,
    table,
    unpack_token_ids,
)
from tricorne.llm.packing import assemble_sequences, split_into_pieces, pack_pieces


def collect_validated_sequences(placements_df, capacity):
    """Group placements by sequence, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for row in placements_df.orderBy("offset").collect():
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def create_pieces_df(spark, lengths):
    return table(
        spark,
        [(length,) for length in lengths],
        "length BIGINT",
        clashing=["row", "offset", "partition"],
    )


def test_split_pack_and_assemble_preserve_all_tokens(spark):
    rng = random.Random(0)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" a" * size for size in (62, 63, 64, 127, 128)),
                random_text(rng, 20_000),
            ]
        )
    ]
    rows += [
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        *((60 + n, random_text(rng, n)) for n in range(40)),
    ]
    placements_df = pack_pieces(
        split_into_pieces(table(spark, rows, clashing=["length", "ids"]), 64), 64
    ).placements
    sequences = collect_validated_sequences(placements_df, 64)

    expected = []
    for doc_id, text in rows:
        ids = encode_document(text)
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected += [
            (doc_id, n, max(end - 64, 0), ids[max(end - 64, 0) : end])
            for n, end in enumerate(ends)
        ]
    actual = [
        (row.doc_id, row.piece, row.start, unpack_token_ids(row.ids))
        for pieces in sequences.values()
        for row in pieces
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert {
        row.sequence_id: (row.ids, row.lengths)
        for row in assemble_sequences(placements_df).collect()
    } == {
        sequence_id: (
            b"".join(row.ids for row in pieces),
            [len(row.ids) // 4 for row in pieces],
        )
        for sequence_id, pieces in sequences.items()
    }


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    packings = [
        pack_pieces(
            create_pieces_df(spark, lengths),
            100,
            partition_pieces=100,
            max_exchanges=limit,
        )
        for limit in (0, 3)
    ]
    baseline, exchanged = (
        collect_validated_sequences(packing.placements, 100) for packing in packings
    )
    assert sorted(
        row.length for pieces in exchanged.values() for row in pieces
    ) == sorted(lengths)
    assert len(exchanged) < len(baseline) and len(exchanged) < 1.02 * math.ceil(
        sum(lengths) / 100
    )

    certificates = packings[1].certificates.collect()
    assert all(
        row.lower_bound <= row.sequences and row.pieces < 200 for row in certificates
    )
    uncertified_pieces = sum(
        row.pieces for row in certificates if row.exchange == 0 and not row.certified
    )
    assert (
        0
        < sum(row.pieces for row in certificates if row.exchange == 1)
        <= uncertified_pieces
    )


def test_certified_partitions_are_not_repacked(spark):
    packing = pack_pieces(
        create_pieces_df(spark, [51] * 300), 100, partition_pieces=100
    )
    assert [
        (row.exchange, row.certified) for row in packing.certificates.collect()
    ] == [(0, True)] * 3
    assert packing.placements.columns == [
        "length",
        "row",
        "partition",
        "sequence_id",
        "offset",
    ]


def test_empty_input_and_invalid_piece_lengths(spark):
    assert pack_pieces(split_into_pieces(table(spark, []))).placements.collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_pieces_df(spark, [None, 0, 100, 101]), 100)
