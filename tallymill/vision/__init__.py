"""Computer vision on DataFrames: tensor preprocessing, CNN training and inference, and prediction explanations.

Each image is a row with ``height``, ``width`` and greyscale ``pixels`` in row-major order, from -1 (black) to 1.
"""
