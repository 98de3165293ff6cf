"""Scripts that need care when texts are cut into words."""

#: Letters of scripts written without spaces between words, as ranges for a pattern: Thai, Lao, Burmese, Khmer,
#: Japanese and Chinese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
