"""Token ids as Arrow files of equal-length sequences that can be memory-mapped and read at random."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floorline.llm.common import read_table, stored
from floorline.session import new_output_dir

#: Sequences per record batch of a file.
BATCH_SEQUENCES = 256
#: Words whose ids a task remembers at most; the memory is emptied when it is full.
REMEMBERED_WORDS = 800_000
#: Characters encoded together, unless a single text is longer.
ENCODED_TOGETHER = 2_000_000

OTHER, SPACE, LETTER = 0, 1, 2
#: Factor of the rolling hash that tells words apart, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def _character_kinds() -> np.ndarray:
    """Kind of every code point: white space, letter or digit, or other."""
    return np.array([SPACE if c.isspace() else LETTER if c.isalnum() else OTHER for c in map(chr, range(0x110000))], np.uint8)


def _part_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where byte-level BPE always starts a new piece, whatever surrounds the text there.

    That is before a space that a letter follows, after a word, and before a word that
    follows other characters. An apostrophe stays with the letters around it, and white
    space that a word follows directly stays with it unless it is a single character.
    """
    kind = kinds[codes]
    letter, blank = kind == LETTER, codes == ord(" ")
    after = np.zeros((3, len(codes)), bool)
    after[0, :-1] = letter[1:]
    apostrophe = codes == ord("'")
    word_ends = ~letter & ~(apostrophe & after[0])
    word_ends[0], word_ends[1:] = True, word_ends[1:] & letter[:-1]
    after[1, 1:] = letter[:-1] | blank[:-1] | apostrophe[:-1]
    after[2, 2:] = (kind[1:-1] == SPACE) & (kind[:-2] == SPACE)
    return (blank & after[0]) | word_ends | (letter & ~after[1] & ~after[2])


def _byte_alphabet() -> dict[int, int]:
    """How byte-level BPE spells bytes: printable Latin-1 characters stand for themselves, the others for 256 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + i for i, byte in enumerate(others)}


class WordEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, running the merges once per distinct word.

    Texts are cut where the tokenizer always starts a new piece, so a text's ids are
    those of its parts put together. A text that spells one of the tokenizer's special tokens
    is encoded whole, since the tokenizer looks for those before it cuts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.alphabet = self.tokenizer.model, _byte_alphabet()
        self.dtype = np.dtype("u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "u4")
        self.kinds = _character_kinds()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as integers of ``dtype``."""
        whole = [i for i, text in enumerate(texts) if any(token in text for token in self.special)]
        if whole:
            plain = self._by_words(["" if i in whole else text for i, text in enumerate(texts)])
            for i in whole:
                plain[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, self.dtype)
            return plain
        return self._by_words(texts)

    def _by_words(self, texts: list[str]) -> list[np.ndarray]:
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        borders = np.cumsum([len(text) + 1 for text in texts]) - 1
        cut = _part_starts(codes, self.kinds)
        cut[0] = cut[borders] = cut[borders[:-1] + 1] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(codes))
        _, first, part = np.unique(self._hashes(codes, starts, ends), return_index=True, return_inverse=True)
        other = np.flatnonzero(~self._equal(codes, starts, ends - starts, first[part]))
        first, part[other] = np.concatenate([first, other]), len(first) + np.arange(len(other))
        words = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self._learn(words)
        ids = [self.known[word] for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        at = np.cumsum(sizes) - sizes
        border = np.searchsorted(starts, borders)
        counts = sizes[part]
        counts[border] = 0
        done = np.cumsum(counts)
        flat = np.frombuffer(b"".join(ids), self.dtype)[np.repeat(at[part] - done + counts, counts) + np.arange(done[-1])]
        return np.split(flat, done[border[:-1]])

    @staticmethod
    def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each part, the same wherever the part stands."""
        powers = np.full(len(codes), FACTOR, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers, out=sums[1:])
        back = np.full(len(codes), INVERSE, np.uint64)
        back[0] = 1
        return (sums[ends] - sums[starts]) * np.cumprod(back, out=back)[starts]

    @staticmethod
    def _equal(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, like: np.ndarray) -> np.ndarray:
        """Whether each part spells the same as the part that ``like`` names: equal hashes alone don't say so."""
        shift = np.where(sizes == sizes[like], starts[like] - starts, 0)
        differs = codes != codes[np.arange(len(codes)) + np.repeat(shift, sizes)]
        return (sizes == sizes[like]) & (np.add.reduceat(differs, starts, dtype=np.int64) == 0)

    def _learn(self, words: list[str]) -> None:
        missing = [word for word in words if word not in self.known]
        if len(self.known) + len(missing) > REMEMBERED_WORDS:
            self.known, missing = {}, words
        mixed = []
        for word in missing:
            if word.lstrip(" ").isalpha():  # a single word needs the merges alone
                spelled = word.encode().decode("latin-1").translate(self.alphabet)
                self.known[word] = array(self.dtype.char, [token.id for token in self.model.tokenize(spelled)]).tobytes()
            else:
                mixed.append(word)
        for word, encoded in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)):
            self.known[word] = array(self.dtype.char, encoded.ids).tobytes()


class SequenceWriter:
    """Packs documents into sequences of ``length`` ids and writes them to one Arrow file."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        documents = [("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))]
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length)), *documents])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.docs, self.ends = [], [], []
        self.waiting = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.waiting)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._write(self.waiting // self.length)

    def _write(self, sequences: int) -> None:
        ids, size = np.concatenate(self.ids), sequences * self.length
        mask = np.arange(size) < len(ids)
        rest = ids[size:]
        ids = np.concatenate([ids[:size], np.zeros(size - min(size, len(ids)), self.dtype)])
        ends = np.array(self.ends, np.int64)
        done = int(np.searchsorted(ends, size, "right"))
        offsets = pa.array(np.searchsorted(ends[:done], np.arange(sequences + 1) * self.length, "right").astype(np.int32))
        within = (ends[:done] - 1) % self.length + 1
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(offsets, pa.array(self.docs[:done], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(within, pa.int32())),
        ]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.ids, self.docs, self.ends = [rest], self.docs[done:], list(ends[done:] - size)
        self.waiting = len(rest)

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.file.close()


class SequenceFile:
    """Random access to a token file; sequences are views of the mapped file.

    Each row has ``ids`` and ``mask`` (false for padding) of the same length, and the
    doc_ids that end in it with ``doc_ends``, the place after each one's last id.
    """

    def __init__(self, source):
        self.file = pa.ipc.open_file(pa.memory_map(source) if isinstance(source, str) else source)
        sizes = [self.file.get_batch(i).num_rows for i in range(self.file.num_record_batches)]
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)

    def __len__(self) -> int:
        return int(self.starts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of one sequence, without copying either."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        at = int(np.searchsorted(self.starts, index, "right")) - 1
        batch, row = self.file.get_batch(at), index - int(self.starts[at])
        return batch["ids"].slice(row, 1).flatten().to_numpy(), batch["mask"].slice(row, 1).flatten()

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document's id and token ids, in file order."""
        begun: list[np.ndarray] = []
        for at in range(self.file.num_record_batches):
            batch = self.file.get_batch(at)
            ids, begin, length = batch["ids"].flatten().to_numpy(), 0, batch["ids"].type.list_size
            rows = np.repeat(np.arange(batch.num_rows), batch["doc_ends"].value_lengths())
            ends = rows * length + batch["doc_ends"].flatten().to_numpy()
            for doc_id, end in zip(batch["doc_ids"].flatten().to_pylist(), ends.tolist()):
                yield doc_id, np.concatenate([*begun, ids[begin:end]])
                begun, begin = [], end
            begun.append(ids[begin:])


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, order: list[str], length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode every text, append ``end_id`` and write Arrow files under ``folder``.

    Documents follow ``order`` (columns of ``docs``) across files and within them;
    equal keys are ordered by text. A null text is empty, so its document is
    ``end_id`` alone; a null doc_id is kept as null. Each task writes one file of its
    own under a temporary name and renames it when complete, so a repeated task
    replaces its file. Returns the file list: part, path, n_docs, n_tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, n_docs = TaskContext.get(), None, 0
        filesystem, base = pafs.FileSystem.from_uri(folder)
        part = task.partitionId()
        path, partial = f"{base}/tokens-{part:06d}.arrow", f"{base}/.tokens-{part:06d}-{task.taskAttemptId()}"
        for batch in batches:
            if writer is None:
                encoder = _encoder(sent.value)
                sink = filesystem.open_output_stream(partial)
                writer = SequenceWriter(sink, length, encoder.dtype)
            n_docs += batch.num_rows
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            groups = np.cumsum([len(text) for text in texts]) // ENCODED_TOGETHER
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
            for first, last in zip(edges, edges[1:]):
                for doc_id, ids in zip(doc_ids[first:last], encoder.encode(texts[first:last])):
                    writer.add(doc_id, np.append(ids, encoder.dtype.type(end_id)))
        if writer is not None:
            writer.close()
            sink.close()
            filesystem.move(partial, path)
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": n_docs, "n_tokens": writer.total}])

    text = F.coalesce("text", F.lit(""))
    keys = [docs[c] for c in order]
    _make_folder(folder)
    ordered = (
        docs.select(*[k.alias(f"key_{i}") for i, k in enumerate(keys)], F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .repartitionByRange(*[f"key_{i}" for i in range(len(keys))], F.xxhash64("text"))
        .sortWithinPartitions(*[f"key_{i}" for i in range(len(keys))], F.xxhash64("text"))
    )
    return stored(ordered.select("doc_id", "text").mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint"), "token-files")


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The Python worker's encoder, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def _make_folder(folder: str) -> None:
    filesystem, base = pafs.FileSystem.from_uri(folder)
    filesystem.create_dir(base, recursive=True)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, path.

    The running start needs one short row per file, not per document.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start, out = row["start"], []
                with filesystem.open_input_file(row["path"]) as source:
                    for doc_id, ids in SequenceFile(source).documents():
                        out.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), row["path"]))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "path"],
                )

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, path string")


def tokenize_to_files(docs: DataFrame, tokenizer_path: str | None = None, order: list[str] | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new folder of the shared storage and describe each document from them.

    ``tokenizer_path`` defaults to the 50k byte-level BPE in ``$TOKENIZER_DIR``;
    ``order`` to ascending doc_id.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = new_output_dir(docs.sparkSession, "tokens")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_token_files(write_token_files(docs, folder, tokenizer_json, order or ["doc_id"]), folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from the whole corpus."""
    return tokenize_to_files(read_table(spark, folder, "documents"))
