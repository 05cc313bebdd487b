from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taktline.llm.arrays import _P1, argsort_hashes, scramble
from taktline.llm.packed_tables import PlainEncoding, Split16Encoding, Small, sum_by_key

NUMBERS = st.lists(
    st.sampled_from([-1, 0, 254, 255, 256, 65534, 65535, 65536])
    | st.integers(-(2**63), 2**63 - 1)
)


@pytest.mark.parametrize(
    "form", [PlainEncoding("i8"), Small("u1"), Small("u2"), Split16Encoding()]
)
@given(first=NUMBERS, second=NUMBERS)
def test_packed_rows_round_trip_together_and_individually(form, first, second):
    encoded_columns = form.split(
        np.array(first + second, np.int64), np.cumsum([0, len(first), len(second)])
    )
    assert form.join(*encoded_columns).tolist() == first + second
    assert form.join(*(column[1:] for column in encoded_columns)).tolist() == second


@given(NUMBERS)
def test_argsort_orders_hashes_that_differ_only_in_low_bits(hashes):
    assert argsort_hashes(np.array(hashes, np.int64)).tolist() == sorted(
        range(len(hashes)), key=hashes.__getitem__
    )


@pytest.mark.parametrize(
    "factor", [1, pow(int(_P1), -1, 2**64)], ids=["spread", "tied"]
)
@given(numbers=NUMBERS)
def test_sum_by_key_preserves_input_order_despite_hash_collisions(factor, numbers):
    keys = np.array(numbers + numbers[::2], np.int64) * np.uint64(factor).view(np.int64)
    totals = sum_by_key({"key": keys, "uses": np.ones_like(keys)}, keys, ["uses"])
    assert list(zip(totals["key"], totals["uses"])) == list(
        Counter(keys.tolist()).items()
    )


def test_hashing_large_array_matches_hashing_in_chunks():
    numbers = np.arange(50_000)
    assert (
        scramble(numbers) == np.concatenate(list(map(scramble, np.split(numbers, 50))))
    ).all()
