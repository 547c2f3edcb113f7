"""Extract the main text of web pages by comparing pages from the same host."""
