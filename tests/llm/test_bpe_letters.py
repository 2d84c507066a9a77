"""Token ids equal the library's for every letter and for words of any length."""

import os
import random
import time

from tokenizers import Tokenizer

from fundscope.llm.word_bpe import Library, Speculative, TextEncoder, Vocabulary

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_of_every_letter_and_of_long_words():
    vocabulary, library = Vocabulary(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    rng = random.Random(3)
    texts = [f"a{chr(c)}b {chr(c)} {chr(c)}an" for c in range(0x250)]
    texts += ["".join(rng.choices("etaoinshrdluxqz", k=n)) for n in (3, 50, 700, 5000)]
    for encoder in (Speculative, Library):
        ids, counts = TextEncoder(vocabulary, encoder(vocabulary)).encode(texts)
        ends = counts.cumsum()
        for text, end, n in zip(texts, ends, counts):
            assert ids[end - n : end].tolist() == library.encode(text, add_special_tokens=False).ids, text[:40]


def test_a_word_of_a_hundred_thousand_letters_takes_seconds():
    vocabulary = Vocabulary(VOCABULARY)
    word = "".join(random.Random(4).choices("etaoinshrdlu", k=100_000))
    began = time.monotonic()
    Speculative(vocabulary).encode([word])
    assert time.monotonic() - began < 20
