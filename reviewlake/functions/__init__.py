"""Column expressions: JSON casting, sentiment rules, rating metrics and UTC date helpers."""
