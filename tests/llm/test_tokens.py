"""Token ids of single texts against the tokenizers library."""

from tokenizers import Tokenizer

from starmill.llm import tokens

# Made up for the test: marks around words, case that changes with composition, special tokens, control characters.
TEXTS = [
    "Word. WORD, word!!! (word) word's words' _word_ a1. 12. ... '",
    "Σας, ΣΑΣ. J̌a. É. שׁ. İx, ﬁn, ß!? 한국. ９. ǅ.",
    "<|endoftext|> end<|endoftext|>. <|startoftext|>, a\x1cb,\n c..",
    "",
    None,
]


def expected(path, texts):
    return [tokens.packed(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_words_have_the_ids_of_their_text():
    path = tokens.tokenizer_file("word_bpe_49k.json")
    assert list(tokens.WordTokenizer(path).encode(TEXTS)) == expected(path, TEXTS)


def test_forgotten_words_are_learnt_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(tokens, "WORDS_AT_ONCE", 2)
    path = tokens.tokenizer_file("word_bpe_49k.json")
    tokenizer = tokens.WordTokenizer(path)
    for texts in (TEXTS, TEXTS[:1], ["Word! other, Words."], TEXTS):
        assert list(tokenizer.encode(texts)) == expected(path, texts)


def test_words_of_letters_share_one_call():
    """A call for each distinct word took longer than the words themselves."""
    path = tokens.tokenizer_file("word_bpe_49k.json")
    tokenizer = tokens.WordTokenizer(path)
    library, alone = tokenizer.tokenizer, []

    class Recorder:
        encode = library.encode

        def encode_batch_fast(self, words, **options):
            alone.extend(words)
            return library.encode_batch_fast(words, **options)

    tokenizer.tokenizer = Recorder()
    # Made up for the test.
    texts = ["Straße, Élan and plain words; l'eau 12 words."]
    assert list(tokenizer.encode(texts)) == expected(path, texts)
    assert set(alone) - {""} == {",", ";", ".", "l'eau", "12"}
