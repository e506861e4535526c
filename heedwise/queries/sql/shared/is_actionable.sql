suggestion_type IN ('Schedule a Call', 'Send a VAE')
