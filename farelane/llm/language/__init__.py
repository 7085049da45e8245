"""Language identification, including per-language proportions for multilingual documents."""
