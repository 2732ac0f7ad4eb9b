"""Query plan utilities shared by the operators: sized intermediate tables and skew-tolerant joins and rankings."""
