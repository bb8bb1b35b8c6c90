"""Operations for preparing training text: licences, duplicates, quality, toxicity, packing, mixing, language models."""
