"""The rules that turn landed tables into the star's fact and dimensions."""
