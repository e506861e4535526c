"""Unicode ranges for scripts that do not separate words with spaces."""

# Thai, Lao, Myanmar, Khmer, kana and CJK ideographs, written as a regex character class body that is valid
# in both Java and RE2. Word-level operators treat each of these characters as a separate word.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
