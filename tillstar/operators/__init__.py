"""DataFrame operators that give exact results and keep work distributed under key skew."""
