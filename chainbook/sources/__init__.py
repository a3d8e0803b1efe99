"""Readers for the transfer logs and the address registry."""

from chainbook.sources.ledger import Ledger, read_nft_transfers, read_token_transfers
from chainbook.sources.registry import clean_registry, config_from_registry, read_registry
from chainbook.sources.schemas import NFT_SCHEMA, REGISTRY_SCHEMA, TOKEN_SCHEMA

__all__ = [
    "Ledger",
    "read_nft_transfers",
    "read_token_transfers",
    "clean_registry",
    "config_from_registry",
    "read_registry",
    "NFT_SCHEMA",
    "TOKEN_SCHEMA",
    "REGISTRY_SCHEMA",
]
