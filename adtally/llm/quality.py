"""Document quality scoring with a byte-level convolutional network that supports any language and script."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from adtally.llm.convnet import CHUNK_BYTES, Network, train
from adtally.llm.corpus import sample_by_label
from adtally.llm.texts import map_texts, concat_ranges, to_utf8
from adtally.llm.workers import broadcast_model

OVERLAP_BYTES = 8


def chunk_texts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks covering every byte. Return the chunks and the chunk count per text.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are zero-padded.
    """
    data, offsets = to_utf8(texts)
    sizes = np.diff(offsets)
    stride = CHUNK_BYTES - OVERLAP_BYTES
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_starts // stride) + 1
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = offsets[text_indices] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, last_starts[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    partial_indices = np.flatnonzero(sizes[text_indices] < CHUNK_BYTES)
    chunks[partial_indices] *= (
        np.arange(CHUNK_BYTES) < sizes[text_indices[partial_indices], None]
    )
    return chunks, counts


@dataclass(frozen=True)
class QualityModel:
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 2000,
        chunks_per_doc: int = 32,
        steps: int = 500,
    ) -> "QualityModel":
        """Train on up to ``docs_per_label`` documents per ``label`` (1 for high quality, 0 for low quality).

        Long documents are downsampled to ``chunks_per_doc`` chunks spaced evenly from start to end, which also bounds
        the sample size in bytes: 16 MB by default. With no labels, every score is 0.5.
        """

        def sample_chunks(texts: pa.StringArray) -> pa.Array:
            chunks, counts = chunk_texts(texts)
            spans = pairwise([0, *np.cumsum(counts)])
            sampled_indices = (
                np.linspace(start, end - 1, min(end - start, chunks_per_doc), dtype=int)
                for start, end in spans
            )
            return pa.array(
                [chunks[indices].tobytes() for indices in sampled_indices], pa.binary()
            )

        sample = sample_by_label(docs, labels, docs_per_label)
        training_data = sample.select(
            "doc_id",
            "label",
            "weight",
            map_texts(sample_chunks, "binary").alias("chunks"),
        )
        table = training_data.toArrow().sort_by("doc_id")
        doc_buffers = table["chunks"].to_pylist()
        chunks = np.frombuffer(b"".join(doc_buffers), np.uint8).reshape(-1, CHUNK_BYTES)
        counts = np.array([len(buffer) // CHUNK_BYTES for buffer in doc_buffers])
        return cls(
            train(
                chunks,
                counts,
                table["label"].to_numpy(),
                table["weight"].to_numpy(),
                steps,
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, using all of its bytes.

        A null or empty text is scored as a single chunk of padding.
        """
        network = broadcast_model(self.network)
        return map_texts(
            lambda texts: pa.array(network.value.probabilities(*chunk_texts(texts))),
            "double",
            text,
        )
