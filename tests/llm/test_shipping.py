"""Tests that serialized task code loads on executors without cuadre installed."""

import pickle
from io import BytesIO

import pytest
from pyspark import cloudpickle

from cuadre.llm import (
    alignment,
    context_counts,
    context_mixing,
    language_id,
    link_index,
    packing,
    prefix_trie,
    search,
    transcript_pages,
    transcripts,
    trie_shards,
)


class LibraryFreeUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "cuadre"
        ), f"{module}.{name} would have to be installed"
        if name == "_class_setstate":
            # Stub this out: in-process it would overwrite the real class's methods for later tests.
            return lambda cls, state: cls
        return super().find_class(module, name)


@pytest.mark.parametrize(
    "shipped",
    [
        *(alignment.Aligner, link_index._index_blocks, link_index._aggregate_postings),
        *(
            context_mixing.ByteModel,
            context_mixing._train_shard,
            context_mixing._score_shard,
        ),
        *(
            context_mixing._find_rare_windows,
            context_counts._find_missing_grams,
            context_counts._look_up_counts,
        ),
        *(search._pack_query_block, search._TileSearcher),
        *(language_id.LanguageFilters, packing._pack_shard),
        *(prefix_trie._digest_runs, trie_shards.shard_nodes),
        *(
            transcripts.TranscriptModel,
            transcripts._count_events,
            transcripts._count_names,
        ),
        *(
            transcript_pages._summarize_page,
            transcript_pages._count_page_markers,
            transcript_pages._compute_page_transitions,
        ),
        *(
            transcript_pages._decode_boundary_states,
            transcript_pages._split_page,
            transcript_pages._render_page,
        ),
    ],
)
def test_task_code_is_pickled_by_value(shipped):
    assert LibraryFreeUnpickler(BytesIO(cloudpickle.dumps(shipped))).load()
