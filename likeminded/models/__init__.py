"""Learned models that serve as alternatives or complements to neighbour-based prediction."""
