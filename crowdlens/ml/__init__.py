"""Risk classifier: hash split, label encoding, random-forest training,
a versioned model store with signature and input example, and scoring."""
