"""Column -> Column building blocks: log and CSV grammars, text cleaning, anagram keys."""
