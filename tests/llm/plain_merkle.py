"""In-memory, pure-Python reference implementation of Merkle manifests."""

from collections import defaultdict
from hashlib import sha256


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(node, proof):
    for step in proof:
        node = digest(step["left"], node, step["right"])
    return node


def tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, indices = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (parent, offset) in zip(
            proofs, (divmod(index, fanout) for index in indices)
        ):
            proof.append(
                {
                    "left": "".join(chunks[parent][:offset]),
                    "right": "".join(chunks[parent][offset + 1 :]),
                }
            )
        nodes, indices = [digest(*chunk) for chunk in chunks], [
            index // fanout for index in indices
        ]
    return nodes[0], proofs


def manifest(rows, fields, fanout=16):
    """Return the Merkle root of the document dicts and the `group`, `id`, `leaf`, `subroot` and `proof` of each."""
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(
            {
                "group": row["source"],
                "id": row["doc_id"],
                "leaf": hash_leaf(map(row.get, fields)),
            }
        )
    sorted_groups = [
        groups[name]
        for name in sorted(
            groups, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    for members in sorted_groups:
        members.sort(
            key=lambda member: (member["id"] is not None, member["id"], member["leaf"])
        )
    subtrees = [
        tree([member["leaf"] for member in members], fanout)
        for members in sorted_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return root, [
        member | {"subroot": subroot, "proof": proof + subroot_proof}
        for members, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for member, proof in zip(members, proofs)
    ]
