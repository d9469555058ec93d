"""Brute-force reference implementations of the operators, shared across test modules."""

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Collection, Iterable
from functools import cache, reduce
from itertools import combinations
from pathlib import Path

import numpy as np
import xxhash
from tokenizers import Tokenizer

from citelake.llm.tokenization import DEFAULT_VOCABULARY
from tests.llm.texts import ascii_lower, split


def reference_nearest_neighbors(rows: dict, queries: dict, k: int) -> list[tuple]:
    def find_top_k(query: bytes) -> list[tuple[int, int]]:
        query_bits = int.from_bytes(query, "little")
        candidates = (
            (i, int.from_bytes(code, "little"))
            for i, code in rows.items()
            if code is not None
        )
        return sorted(
            ((query_bits ^ code).bit_count(), vec_id) for vec_id, code in candidates
        )[:k]

    neighbors = [
        (query_id, vec_id, distance, rank)
        for query_id, query in queries.items()
        if query is not None
        for rank, (distance, vec_id) in enumerate(find_top_k(query), start=1)
    ]
    return sorted(neighbors, key=repr)


def reference_fingerprint(text: str | None) -> int:
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_component_roots(fingerprints, edges)


def reference_component_roots(
    ids: Iterable[int], edges: Collection[tuple[int, int]]
) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id in ids}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_shingles(text: str | None, size: int) -> set[tuple]:
    words = split(ascii_lower(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def reference_jaccard_links(
    sets: dict[int, set], threshold_percent: int
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the intersection and union sizes for each pair of ids that meets the Jaccard threshold."""
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    sizes = {
        (a, b): (overlap, len(sets[a]) + len(sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
        if overlap
    }
    return {
        pair: (overlap, union)
        for pair, (overlap, union) in sizes.items()
        if 100 * overlap >= threshold_percent * union
    }


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_manifest(rows: list[dict], arity: int = 2) -> list[dict]:
    """Build the Merkle trees in memory and return each row's leaf hash, subroot, root and inclusion proof."""

    def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[dict]]]:
        positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
        while len(nodes) > 1:
            sibling_groups = [
                nodes[start : start + arity] for start in range(0, len(nodes), arity)
            ]
            for proof, position in zip(proofs, positions):
                siblings, offset = sibling_groups[position // arity], position % arity
                proof.append(
                    {
                        "before": "".join(siblings[:offset]),
                        "after": "".join(siblings[offset + 1 :]),
                    }
                )
            nodes, positions = [sha256(*siblings) for siblings in sibling_groups], [
                position // arity for position in positions
            ]
        return nodes[0], proofs

    leaves_by_lang = defaultdict(dict)
    for row in sorted(
        rows,
        key=lambda row: (
            row["lang"] is not None,
            (row["lang"] or "").encode(),
            row["doc_id"],
        ),
    ):
        leaves_by_lang[row["lang"]][row["doc_id"]] = reference_leaf_hash(row)
    subtrees = [
        build_merkle_tree(list(leaves.values())) for leaves in leaves_by_lang.values()
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        {
            "doc_id": doc_id,
            "leaf": leaf,
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for leaves, (subroot, proofs), subroot_proof in zip(
            leaves_by_lang.values(), subtrees, subroot_proofs
        )
        for (doc_id, leaf), proof in zip(leaves.items(), proofs)
    ]


def reference_root_from_proof(leaf: str, proof: list[dict]) -> str:
    return reduce(
        lambda node, step: sha256(step["before"], node, step["after"]), proof, leaf
    )


def reference_pages(
    htmls: dict, min_bytes: int = 0, digest_prefix: str = ""
) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id in sorted(htmls):
        payload = (htmls[page_id] or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        warc_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                digest_prefix
                + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *warc_fields,
            )
        )
    return sorted(rows, key=repr)


@cache
def tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def token_ids(text: str | None, name: str = DEFAULT_VOCABULARY) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def sequence_lengths(chunks: list[dict], capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())
