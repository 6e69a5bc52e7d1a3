"""Token ids of texts with very long runs of white space."""

import os

import numpy as np
import tokenizers

from atelier.llm.tokens import TokenEncoder


def test_a_million_spaces_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    official = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    text = "words before " * 90_000 + " " * 1_000_100 + "x and after"
    found = np.frombuffer(TokenEncoder(folder).encode(text), "<u4").tolist()
    assert found == official.encode(text, add_special_tokens=False).ids
