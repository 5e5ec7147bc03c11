"""Property-based tests that compare array helpers and sorted hash arrays with plain Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelrank.llm.arrays import is_duplicated
from funnelrank.llm.weight_tables import SortedHashArrays

KEYS = st.one_of(
    st.integers(-(2**63), 2**63 - 1), st.sampled_from([-(2**63), -1, 0, 1, 2**63 - 1])
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(KEYS, st.integers(1, 99)), st.lists(KEYS))
def test_sorted_hash_arrays_match_dict_lookup_for_any_key_distribution(
    weights, extra_keys
):
    table = SortedHashArrays.of(
        np.array(list(weights), np.int64), np.array(list(weights.values()), np.int64)
    )
    lookup_keys = [*extra_keys, *weights]
    values, found = table.find(np.array(lookup_keys, np.int64).reshape(-1, 1))
    assert values.tolist() == [[weights.get(key, 0)] for key in lookup_keys]
    assert found.tolist() == [[key in weights] for key in lookup_keys]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)))
def test_is_duplicated_flags_all_occurrences(values):
    assert is_duplicated(np.array(values, np.int64)).tolist() == [
        values.count(value) > 1 for value in values
    ]
