"""DataFrame operators designed for heavy data skew, such as one key holding a third of the rows."""
