"""Sharded storage for a tokenized corpus. Shards are compressed wavelet matrices that support access, count and search.

A corpus folder contains the shard files and a Parquet ``manifest``. The file layout is little-endian::

    8 bytes   TKWAVE01
    uint64    token count
    uint32    section count
    uint64[]  the size of each section
    sections  Zstandard frames with checksums: document ids (int64), their null flags (one byte each), document lengths
              (int64), the alphabet (int32), then the bit-planes, most significant first

Each task attempt writes to unique paths, and only files listed in the manifest are read. A lost executor can therefore
leave orphaned files, but cannot corrupt the corpus.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from taktline.llm.arrays import flatten, list_array, lengths_to_offsets
from taktline.llm.chunks import ChunkCache, word_starts
from taktline.llm.tasks import Columns, map_batches, settle, sanitize_text
from taktline.llm.wavelet import BitPlane, WaveletMatrix
from taktline.llm.words import binary_array, text_bytes
from taktline.operators.running import cumulative_aggregate
from taktline.session import spread
from taktline.sources.folder import Folder

_MAGIC = b"TKWAVE01"
_HEADER = struct.Struct("<8sQI")


class Shard(NamedTuple):
    """A sequence of complete documents. Document ``i`` spans tokens ``offsets[i]:offsets[i + 1]`` of the matrix."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(False),
            np.diff(self.offsets).astype("<i8"),
            self.matrix.alphabet.astype("<i4"),
            *(plane.packed for plane in self.matrix.planes),
        ]
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        frames = [compressor.compress(section.tobytes()) for section in sections]
        sizes = np.array([len(frame) for frame in frames], "<u8")
        return b"".join(
            [
                _HEADER.pack(_MAGIC, len(self.matrix), len(frames)),
                sizes.tobytes(),
                *frames,
            ]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        if not content.startswith(_MAGIC):
            raise ValueError("not a token shard")
        _, num_tokens, num_sections = _HEADER.unpack_from(content)
        sizes = np.frombuffer(content, "<u8", num_sections, _HEADER.size)
        bounds = (
            _HEADER.size + sizes.nbytes + lengths_to_offsets(sizes.astype(np.int64))
        )
        sections = (
            zstandard.decompress(content[start:end])
            for start, end in zip(bounds, bounds[1:])
        )
        doc_ids, null_mask, lengths, alphabet, *packed_planes = sections
        planes = [
            BitPlane(np.frombuffer(plane, np.uint8), num_tokens)
            for plane in packed_planes
        ]
        return cls(
            pa.array(
                np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
            ),
            lengths_to_offsets(np.frombuffer(lengths, "<i8")),
            WaveletMatrix(np.frombuffer(alphabet, "<i4"), planes),
        )


class LibraryTokenizer:
    """Wrapper for a ``tokenizers`` JSON file. Adds no special tokens and encodes any in the input as plain text."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        # Per-chunk encoding matches full-text encoding only if text is split solely by the pre-tokenizer regex and
        # tokens map exactly to its bytes.
        supports_chunking = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and all(token["special"] for token in config["added_tokens"])
        )
        self._cache = ChunkCache() if supports_chunking else None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode runs of words together to amortize call overhead, then split the output using token byte lengths."""
        data, bounds = text_bytes(chunks)
        continues_run = (
            word_starts(data)[bounds] & (np.diff(bounds, append=0) > 1) & (bounds > 0)
        )
        runs = (
            binary_array(data, bounds[~continues_run])
            .cast(pa.string())
            .to_numpy(False)
            .tolist()
        )
        token_ids = np.fromiter(chain.from_iterable(self._encode_each(runs)), np.int32)
        return list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), bounds),
        )

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        if self._cache:
            return self._cache.encode(texts, self._encode_chunks)
        return pa.array(
            (self._encode_each([text])[0] for text in texts.to_pylist()),
            pa.list_(pa.int32()),
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_token_id: int = 0,
    shard_bytes: int = 8 * 2**20,
) -> TokenShards:
    """Tokenize each full ``text``, append ``eos_token_id``, and write the tokens in ascending integer ``doc_id`` order.

    A shard holds up to ``shard_bytes`` of text, or one larger document. Null or empty text produces only the EOS token.
    Every row is written: null ids sort first, and duplicate ids are ordered by text. ``folder`` must be accessible to
    all executors and must not already contain a corpus. The text is shuffled once.
    """
    spark = docs.sparkSession
    corpus = TokenShards(spark, Folder(spark, folder).make().path)
    if (corpus.folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    uri = corpus.folder.uri()
    tokenizer = spark.sparkContext.broadcast(LibraryTokenizer(tokenizer_path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = _resolve_file_system(uri)
        attempt_id = uuid.uuid4().hex
        for shard_index, batch in enumerate(batches):
            token_ids, offsets = flatten(tokenizer.value.encode_array(batch["text"]))
            matrix = WaveletMatrix.of(np.insert(token_ids, offsets[1:], eos_token_id))
            content = Shard(
                batch["doc_id"], offsets + np.arange(len(offsets)), matrix
            ).to_bytes()
            name = f"{attempt_id}/{shard_index:08d}.wavelet"
            fs.create_dir(f"{root}/{attempt_id}")
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.write(content)
            yield [name], batch["doc_id"][:1], batch["doc_id"][-1:], [len(batch)], [
                len(matrix)
            ], [len(content)]

    partitioned = docs.select(
        F.col("doc_id").cast("long"), sanitize_text()
    ).repartitionByRange("doc_id")
    schema = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
    shard_stats = settle(
        map_batches(
            partitioned.sortWithinPartitions("doc_id", "text"),
            write_partition,
            schema,
            shard_bytes,
        )
    )
    manifest = cumulative_aggregate(
        shard_stats.withColumn("stop", F.col("n_tokens")),
        ["stop"],
        F.sum,
        ["first_doc_id", "file"],
    )
    manifest.withColumn("start", F.expr("stop - n_tokens")).write.parquet(
        (corpus.folder / "manifest").path
    )
    return corpus


class TokenShards:
    """Reader for a sharded corpus. Positions are global token offsets. Each task opens one shard at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder)

    def manifest(self) -> DataFrame:
        """Return one row per shard file, with its first and last document id, sizes and ``start:stop`` token range."""
        return self.folder.spark.read.parquet((self.folder / "manifest").path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``token_ids`` for every document, including the EOS token."""

        def read_documents(shard: Shard, shard_start: int) -> Iterator[Columns]:
            yield shard.doc_ids, shard_start + shard.offsets[:-1], list_array(
                shard.matrix.tokens(), shard.offsets
            )

        return self.map_shards(
            read_documents, "doc_id long, start long, token_ids array<int>"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the range ``start:stop``. Only overlapping shards are opened."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[Columns]:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, len(shard.matrix))
            )
            yield shard_start + positions, shard.matrix.access(positions)

        return self.map_shards(
            read_range,
            "position long, token_id int",
            f"stop > {start:d} AND start < {stop:d}",
        )

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, using two rank queries per bit-plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, shard_start: int) -> Iterator[Columns]:
            yield unique_ids, [shard.matrix.count(token) for token in unique_ids]

        counts = self.map_shards(count_tokens, "token_id int, occurrences long")
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each occurrence's ``token_id``, ``position``, ``doc_id`` and ``offset`` within the document."""
        unique_ids = sorted(set(token_ids))

        def locate_tokens(shard: Shard, shard_start: int) -> Iterator[Columns]:
            for token in unique_ids:
                positions = shard.matrix.locate(token)
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                yield np.full(
                    len(positions), token
                ), shard_start + positions, shard.doc_ids.take(
                    doc_indices
                ), positions - shard.offsets[
                    doc_indices
                ]

        return self.map_shards(
            locate_tokens, "token_id int, position long, doc_id long, offset long"
        )

    def map_shards(
        self,
        func: Callable[[Shard, int], Iterable[Columns]],
        schema: str,
        where: str = "true",
    ) -> DataFrame:
        """Apply ``func`` to each shard and its start position. ``where`` filters the manifest to prune shards."""
        uri = self.folder.uri()

        def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            fs, root = _resolve_file_system(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_stream(f"{root}/{entry['file']}") as file:
                    shard = Shard.from_bytes(file.read())
                yield from func(shard, entry["start"])

        return map_batches(
            spread(self.manifest().where(where).select("file", "start"), "start"),
            process_shards,
            schema,
        )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
