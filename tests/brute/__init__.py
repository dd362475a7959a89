"""Brute-force reference implementations. They share no code with the jobs except H3, which is tested separately."""
