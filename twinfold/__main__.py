from twinfold.cli import main

main()
