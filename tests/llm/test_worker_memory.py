"""Tests that Python workers retain little memory between tasks."""

import tracemalloc

import pyarrow as pa

from policybook.llm.token_memo import TokenCache


def test_token_cache_memory_per_word_is_bounded():
    num_words = 100_000
    texts = pa.array([" ".join(f"w{i}" for i in range(num_words))])
    batch_sizes = []
    cache = TokenCache(
        lambda batch: batch_sizes.append(len(batch)) or [w[-4:].encode() for w in batch]
    )
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        cache.encode(texts)
        python_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        python_bytes + pa.total_allocated_bytes() - arrow_bytes_before < 40 * num_words
    )

    cache.encode(texts)
    assert sum(batch_sizes) == num_words and max(batch_sizes) < num_words / 10
